WITH {ledger_records}, {late_flags}
SELECT 'type_total' AS output, "type" AS subject, NULL::TIMESTAMPTZ AS window_start, NULL::TIMESTAMPTZ AS window_end,
       sum(amount) AS total_amount, NULL::BIGINT AS txn_count, NULL::BOOLEAN AS is_alert
FROM ledger
WHERE "type" IS NOT NULL
GROUP BY "type"
UNION ALL
SELECT 'window_count' AS output, userId AS subject, window_start, window_end, NULL::DOUBLE AS total_amount,
       count(*)::BIGINT AS txn_count, count(*) > 3 AS is_alert
FROM judged
WHERE NOT is_late
GROUP BY userId, window_start, window_end
