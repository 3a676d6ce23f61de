WITH {decoded_topic}
SELECT userId, count(*)::BIGINT AS txn_count
FROM valid
WHERE userId IS NOT NULL
GROUP BY userId
