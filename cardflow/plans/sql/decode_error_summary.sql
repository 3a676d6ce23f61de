WITH {decoded_topic}
SELECT reason, count(*)::BIGINT AS n_records
FROM decoded
WHERE reason IS NOT NULL
GROUP BY reason
