WITH {ledger_records},
amounts AS (SELECT unnest([10000.0, 25000.0, 50000.0])::DOUBLE AS threshold),
counts AS (SELECT unnest([3.0, 5.0, 10.0])::DOUBLE AS threshold),
spans AS (SELECT unnest([10, 30, 60]) AS span),
windows AS (
    SELECT userId, span, count(*) AS n
    FROM ledger, spans
    WHERE userId IS NOT NULL
    GROUP BY userId, span, epoch_us(event_time) // (span * 1000000)
),
looking_back AS (
    SELECT userId, 10 AS span, count(*) OVER (PARTITION BY userId ORDER BY epoch_us(event_time) RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW) AS n
    FROM ledger WHERE userId IS NOT NULL
    UNION ALL SELECT userId, 30 AS span, count(*) OVER (PARTITION BY userId ORDER BY epoch_us(event_time) RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW) AS n
    FROM ledger WHERE userId IS NOT NULL
    UNION ALL SELECT userId, 60 AS span, count(*) OVER (PARTITION BY userId ORDER BY epoch_us(event_time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS n
    FROM ledger WHERE userId IS NOT NULL
)
SELECT 'high_value' AS rule, threshold, NULL::INTEGER AS window_seconds,
    count(*) FILTER (amount > threshold AND NOT isnan(amount)) AS n_alerts,
    count(DISTINCT userId) FILTER (amount > threshold AND NOT isnan(amount)) AS n_users
FROM amounts LEFT JOIN ledger ON true GROUP BY threshold
UNION ALL
SELECT 'velocity', threshold, s.span, count(*) FILTER (n > threshold), count(DISTINCT userId) FILTER (n > threshold)
FROM counts CROSS JOIN spans s LEFT JOIN windows w ON w.span = s.span GROUP BY threshold, s.span
UNION ALL
SELECT 'velocity_any_span', threshold, s.span, count(*) FILTER (n > threshold), count(DISTINCT userId) FILTER (n > threshold)
FROM counts CROSS JOIN spans s LEFT JOIN looking_back w ON w.span = s.span GROUP BY threshold, s.span
