WITH customers AS (
    SELECT c_custkey AS row_key, 'customer' AS cause_table, c_custkey AS cause_key,
           CASE WHEN c_acctbal < 0 THEN 'invalid' WHEN c_acctbal IS NULL THEN 'unknown' END AS reason
    FROM customer
), judged_orders AS (
    SELECT o_orderkey AS row_key,
           CASE WHEN o_totalprice > 450000 THEN 'invalid' WHEN o_totalprice IS NULL THEN 'unknown'
                WHEN p.row_key IS NULL THEN 'orphan' WHEN p.reason IS NOT NULL THEN 'parent' END AS why,
           if(why = 'parent', p.cause_table, 'orders') AS cause_table,
           if(why = 'parent', p.cause_key, o_orderkey) AS cause_key
    FROM orders LEFT JOIN customers p ON p.row_key = o_custkey
), judged_lines AS (
    SELECT l_orderkey AS row_key, l_linenumber,
           CASE WHEN l_quantity > 45 THEN 'invalid' WHEN l_quantity IS NULL THEN 'unknown'
                WHEN p.row_key IS NULL THEN 'orphan' WHEN p.why IS NOT NULL THEN 'parent' END AS reason,
           if(reason = 'parent', p.cause_table, 'lineitem') AS cause_table,
           if(reason = 'parent', p.cause_key, l_orderkey) AS cause_key
    FROM lineitem LEFT JOIN judged_orders p ON p.row_key = l_orderkey
)
SELECT *
FROM (SELECT 'customer' AS table_name, row_key, NULL::INTEGER AS line_number, reason, cause_table,
             cause_key
      FROM customers
      UNION ALL
      SELECT 'orders', row_key, NULL, why, cause_table, cause_key FROM judged_orders
      UNION ALL
      SELECT 'lineitem', row_key, l_linenumber, reason, cause_table, cause_key FROM judged_lines)
WHERE reason IS NOT NULL
