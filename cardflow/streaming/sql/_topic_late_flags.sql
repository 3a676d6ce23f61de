topic_windowed AS (
    SELECT
        "partition",
        "offset",
        userId,
        event_time,
        to_timestamp(floor(epoch_ms(event_time) / 10000) * 10) AS window_start,
        to_timestamp(floor(epoch_ms(event_time) / 10000) * 10 + 10) AS window_end
    FROM valid
    WHERE userId IS NOT NULL
),
topic_flagged AS (
    SELECT
        *,
        max(event_time) OVER (
            PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stream_time
    FROM topic_windowed
),
topic_judged AS (
    SELECT *, coalesce(window_end <= stream_time, false) AS is_late FROM topic_flagged
)
