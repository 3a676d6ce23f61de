WITH {ledger_records},
windowed AS (
    SELECT userId, to_timestamp(floor(epoch_ms(event_time) / 10000) * 10) AS window_start
    FROM ledger
    WHERE userId IS NOT NULL
)
SELECT userId, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS txn_count
FROM windowed
GROUP BY userId, window_start
