WITH {decoded_topic},
fresh AS (
    SELECT userId, count(*) AS new_count, max(event_time) AS new_at
    FROM valid
    WHERE userId IS NOT NULL
    GROUP BY userId
)
SELECT
    coalesce(s.userId, f.userId) AS userId,
    (coalesce(s.txn_count, 0) + coalesce(f.new_count, 0))::BIGINT AS txn_count,
    greatest(s.updated_at, f.new_at) AS updated_at
FROM user_count_store s
FULL OUTER JOIN fresh f ON s.userId = f.userId
