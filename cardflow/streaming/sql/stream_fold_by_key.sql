WITH {decoded_topic}
SELECT
    userId,
    list_reduce(
        list_prepend(0.0::DOUBLE, list(amount ORDER BY event_time, "partition", "offset")),
        lambda acc, x: acc * 0.5 + x
    ) AS folded
FROM valid
WHERE userId IS NOT NULL
GROUP BY userId
