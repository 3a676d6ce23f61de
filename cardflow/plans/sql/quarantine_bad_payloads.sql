WITH {decoded_topic}
SELECT "partition", "offset", raw_key AS key, raw_value AS value, reason
FROM decoded
WHERE reason IS NOT NULL
