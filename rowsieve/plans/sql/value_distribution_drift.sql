WITH counts AS (
    SELECT sender, sent_month, column_name, value, count(*) AS n
    FROM (SELECT sender, date_trunc('month', sent_at)::DATE AS sent_month,
                 unnest(['id', 'code', 'contractexpdate']) AS column_name,
                 unnest([id, code, contractexpdate]) AS value
          FROM (SELECT DISTINCT * FROM contract_rows) LEFT JOIN feed_files USING (file_id)
          WHERE sent_at IS NOT NULL)
    WHERE column_name <> 'contractexpdate'
       OR regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value >= '0001'
          AND TRY_CAST(value AS DATE) IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT sender, sent_month, column_name, value, sum(now) AS now, sum(before) AS before
    FROM (SELECT *, n AS now, 0 AS before FROM counts
          UNION ALL
          SELECT * REPLACE ((sent_month + INTERVAL 1 MONTH)::DATE AS sent_month), 0, n FROM counts)
    GROUP BY ALL
), shares AS (
    SELECT *, sum(now) OVER whole AS total, sum(before) OVER whole AS total_before,
           sum(now) OVER so_far AS running, sum(before) OVER so_far AS running_before
    FROM paired
    WINDOW whole AS (PARTITION BY sender, sent_month, column_name), so_far AS (whole ORDER BY value)
)
SELECT sender, sent_month, column_name, total::BIGINT AS n_values, total_before::BIGINT AS n_previous,
       if(column_name = 'contractexpdate', max(abs(running / total - running_before / total_before)),
          sum(abs(now / total - before / total_before)) / 2) AS distance
FROM shares
WHERE total > 0 AND total_before > 0
GROUP BY sender, sent_month, column_name, total, total_before
