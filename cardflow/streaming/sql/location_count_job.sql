WITH {decoded_topic}
SELECT location, count(*)::BIGINT AS txn_count
FROM valid
WHERE location IS NOT NULL
GROUP BY location
