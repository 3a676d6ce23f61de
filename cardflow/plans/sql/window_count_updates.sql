WITH {ledger_records},
windowed AS (
    SELECT seq, userId, to_timestamp(floor(epoch_ms(event_time) / 10000) * 10) AS window_start
    FROM ledger
    WHERE userId IS NOT NULL
),
counted AS (
    SELECT
        seq,
        userId,
        window_start,
        window_start + INTERVAL 10 SECOND AS window_end,
        count(*) OVER (PARTITION BY userId, window_start ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS txn_count
    FROM windowed
)
SELECT seq, userId, window_start, window_end, txn_count, txn_count > 3 AS is_alert
FROM counted
