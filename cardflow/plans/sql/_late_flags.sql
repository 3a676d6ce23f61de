windowed AS (
    SELECT
        seq,
        "partition",
        userId,
        event_time,
        to_timestamp(floor(epoch_ms(event_time) / 10000) * 10) AS window_start,
        to_timestamp(floor(epoch_ms(event_time) / 10000) * 10 + 10) AS window_end
    FROM ledger
    WHERE userId IS NOT NULL
),
flagged AS (
    SELECT
        *,
        max(event_time) OVER (
            PARTITION BY "partition" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stream_time
    FROM windowed
),
judged AS (
    SELECT *, coalesce(window_end <= stream_time, false) AS is_late FROM flagged
)
