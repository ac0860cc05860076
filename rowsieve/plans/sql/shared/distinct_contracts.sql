-- The judged rows without loader retries.
SELECT DISTINCT * FROM judged_contracts
