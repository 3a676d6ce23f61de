WITH {decoded_topic}
SELECT "partition", "offset", transactionId, userId, amount
FROM valid
WHERE NOT coalesce(amount < 10000 AND NOT (lower(amount::VARCHAR) LIKE '%nan'), false)
