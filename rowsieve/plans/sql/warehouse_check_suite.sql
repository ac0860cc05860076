WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
), counts(constraint_name, n_rows, n_passed) AS (
    SELECT 'customer_named', count(*), count(c_name) FROM customer
    UNION ALL
    SELECT 'order_has_customer', count(*), count(c_custkey)
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    UNION ALL
    SELECT 'line_has_order', count(*), count(o_orderkey) FROM lines
    UNION ALL
    SELECT 'line_key_unique', count(*), count(l_linenumber) FILTER (copies = 1) FROM lines
    UNION ALL
    SELECT 'shipped_after_order', count(*), count(*) FILTER (l_shipdate >= o_orderdate) FROM lines
), scored AS (
    SELECT *, n_passed / nullif(n_rows, 0) AS compliance,
           if(compliance = 1, 'Success', 'Failure') AS constraint_status
    FROM counts
)
SELECT *, if(bool_and(constraint_status = 'Success') OVER (), 'Success', 'Error') AS check_status
FROM scored
