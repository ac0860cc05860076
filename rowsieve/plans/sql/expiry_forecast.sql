WITH days AS (
    SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE
               AS as_of
), judged AS (
    SELECT as_of, r1 AND r3 AND r4 AND ends_on >= as_of AS ok,
           r1 AND r3 AND r4 AND ends_on >= as_of - INTERVAL 1 MONTH AS was_ok, file_id
    FROM days LEFT JOIN judged_contracts ON true
)
SELECT as_of, count(*) FILTER (ok) AS n_valid, count(*) FILTER (NOT ok) AS n_invalid,
       count(file_id) FILTER (ok IS NULL) AS n_unknown,
       count(*) FILTER (NOT ok AND was_ok AND as_of > DATE '2025-07-01') AS newly_invalid
FROM judged
GROUP BY as_of
