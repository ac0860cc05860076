WITH parsed AS (
    SELECT file_id, line_no, sent_at::DATE AS sent_day,
           regexp_extract(regexp_replace(contractexpdate, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'),
                          '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?$',
                          ['y', 'm', 'd']) AS part,
           TRY_CAST(if(part['y'] > '0000', part['y'], NULL)
                    || '-' || coalesce(nullif(part['m'], ''), '1')
                    || '-' || coalesce(nullif(part['d'], ''), '1') AS DATE) AS expiry_date,
           expiry_date >= sent_day AS in_time, DATE '2025-07-01' <= expiry_date AS still_running
    FROM contract_rows
)
SELECT file_id, line_no, expiry_date, sent_day,
       CASE in_time AND still_running WHEN true THEN 'valid' WHEN false THEN 'invalid'
            ELSE 'unknown' END AS status,
       concat_ws(',', if(NOT in_time, '1', NULL), if(NOT still_running, '2', NULL)) AS failed_rules
FROM parsed
