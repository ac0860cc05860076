SELECT bad.file_id, bad.line_no, bad.empno, bad.sent_at, good.sent_at AS resolved_at,
       (epoch_us(good.sent_at) - epoch_us(bad.sent_at)) // 1000000 AS wait_seconds
FROM (FROM distinct_contracts
      WHERE status = 'invalid' AND empno IS NOT NULL AND sent_at IS NOT NULL) bad
ASOF LEFT JOIN (FROM distinct_contracts WHERE status = 'valid') good
  ON good.empno = bad.empno AND bad.sent_at < good.sent_at
