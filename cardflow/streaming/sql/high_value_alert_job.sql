WITH {decoded_topic}
SELECT "partition", "offset", transactionId, userId, amount, location, "type"
FROM valid
WHERE amount > 25000 AND NOT (lower(amount::VARCHAR) LIKE '%nan')
