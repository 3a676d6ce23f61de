WITH {ledger_records}
SELECT seq, key, transactionId, userId, amount, location, "type", items
FROM ledger
WHERE amount > 25000 AND NOT (lower(amount::VARCHAR) LIKE '%nan')
