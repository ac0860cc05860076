SELECT ['month', 'sender', NULL, 'all'][grouping(sender, business_month) + 1] AS grain,
       sender, business_month,
       count(*) FILTER (status = 'valid') AS n_valid,
       count(*) FILTER (status = 'invalid') AS n_invalid,
       count(*) FILTER (status = 'unknown') AS n_unknown,
       n_valid / nullif(count(*), 0) AS valid_share
FROM (SELECT status, sender, date_trunc('month', business_date)::DATE AS business_month
      FROM distinct_contracts LEFT JOIN feed_files USING (file_id))
GROUP BY ROLLUP (sender, business_month)
