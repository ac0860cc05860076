WITH instants AS (
    SELECT id, sent_at, count(*) AS n,
           sent_at > lag(sent_at) OVER (PARTITION BY id ORDER BY sent_at) + INTERVAL 30 MINUTE AS gap
    FROM judged_contracts
    WHERE status = 'invalid' AND id IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY id, sent_at
)
SELECT id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, sum(n)::BIGINT AS n_rows
FROM (SELECT *, sum(if(gap, 1, 0)) OVER (PARTITION BY id ORDER BY sent_at) AS burst_no FROM instants)
GROUP BY id, burst_no
HAVING sum(n) >= 5
