WITH {decoded_topic},
changes AS (
    SELECT 'type_total' AS store, "type" AS subject, event_time::DATE AS "day", sum(amount) AS change
    FROM valid
    GROUP BY ALL
    UNION ALL
    SELECT 'user_count', userId, event_time::DATE, count(*)::DOUBLE
    FROM valid
    GROUP BY ALL
),
saved AS (
    SELECT 'type_total' AS store, "type" AS subject, total_amount AS saved_value FROM type_total_store
    UNION ALL
    SELECT 'user_count', userId, txn_count::DOUBLE FROM user_count_store
),
opened AS (
    SELECT
        *,
        coalesce(saved_value, 0.0) + coalesce(sum(change) OVER (
            PARTITION BY store, subject ORDER BY "day" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0.0) AS opening
    FROM changes LEFT JOIN saved USING (store, subject)
    WHERE subject IS NOT NULL
)
SELECT store, subject, "day", opening, change, opening + change AS closing FROM opened
