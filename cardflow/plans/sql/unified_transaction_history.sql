WITH {ledger_records}, {decoded_topic},
records AS (
    SELECT 'ledger' AS source, "partition", seq AS position, transactionId, userId, amount, location, type, items, event_time FROM ledger
    UNION ALL
    SELECT 'topic', "partition", "offset", transactionId, userId, amount, location, type, items, event_time FROM decoded WHERE reason IS NULL
),
deliveries AS (
    SELECT *, coalesce('=' || transactionId, source || ' ' || "partition" || ' ' || position) AS delivered FROM records
)
SELECT source, "partition", position, transactionId, userId, amount, location, type, items, event_time,
    count(*) OVER (PARTITION BY delivered) AS n_deliveries, max(event_time) OVER (PARTITION BY delivered) AS last_event_time
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY delivered ORDER BY event_time, source, "partition", position) = 1
