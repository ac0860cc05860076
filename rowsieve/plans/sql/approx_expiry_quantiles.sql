WITH ranked AS (
    SELECT sender, (ends_on - DATE '2025-07-01')::INTEGER AS days_left,
           row_number() OVER (PARTITION BY sender ORDER BY ends_on) AS place,
           count(*) OVER (PARTITION BY sender) AS n_dates
    FROM judged_contracts LEFT JOIN feed_files USING (file_id)
    WHERE ends_on IS NOT NULL
)
SELECT sender, pct, n_dates, days_left
FROM (SELECT *, unnest([1, 25, 50, 75, 99]) AS pct FROM ranked)
WHERE place = (pct * n_dates + 99) // 100
