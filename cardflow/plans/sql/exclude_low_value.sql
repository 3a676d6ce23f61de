WITH {ledger_records}
SELECT seq, key, transactionId, userId, amount, location, "type", items
FROM ledger
WHERE NOT coalesce(amount < 10000 AND NOT (lower(amount::VARCHAR) LIKE '%nan'), false)
