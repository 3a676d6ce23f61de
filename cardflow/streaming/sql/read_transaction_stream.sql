WITH {decoded_topic}
SELECT "partition", "offset", key, transactionId, userId, amount, location, "type", items, event_time
FROM valid
