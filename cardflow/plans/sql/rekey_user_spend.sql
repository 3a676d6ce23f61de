WITH {ledger_records}
SELECT
    seq,
    userId AS key,
    'user spent amount : ' || CASE WHEN (lower(amount::VARCHAR) LIKE '%nan') THEN 'NaN' ELSE amount::VARCHAR END AS value
FROM ledger
