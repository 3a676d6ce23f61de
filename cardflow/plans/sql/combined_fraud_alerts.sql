WITH {ledger_records},
windowed AS (
    SELECT userId, to_timestamp(floor(epoch_ms(event_time) / 10000) * 10) AS window_start
    FROM ledger
    WHERE userId IS NOT NULL
)
SELECT 'high_value' AS rule, userId, transactionId, amount,
       NULL::TIMESTAMPTZ AS window_start, NULL::TIMESTAMPTZ AS window_end, NULL::BIGINT AS txn_count
FROM ledger
WHERE amount > 25000 AND NOT (lower(amount::VARCHAR) LIKE '%nan')
UNION ALL
SELECT 'velocity' AS rule, userId, NULL::VARCHAR AS transactionId, NULL::DOUBLE AS amount,
       window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS txn_count
FROM windowed
GROUP BY userId, window_start
HAVING count(*) > 3
