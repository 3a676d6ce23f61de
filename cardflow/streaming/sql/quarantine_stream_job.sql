WITH {decoded_topic}
SELECT 'transactions' AS topic, "partition", "offset", event_time AS "timestamp", raw_key AS key, raw_value AS value, reason
FROM decoded
WHERE reason IS NOT NULL
