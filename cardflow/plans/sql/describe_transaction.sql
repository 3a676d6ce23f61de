WITH {ledger_records}
SELECT
    seq,
    key,
    'Transaction of ₹' || CASE WHEN (lower(amount::VARCHAR) LIKE '%nan') THEN 'NaN' ELSE amount::VARCHAR END
        || ' by user ' || coalesce(userId, 'null') AS value
FROM ledger
