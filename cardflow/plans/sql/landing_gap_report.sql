WITH envelopes AS (
    SELECT 'txn_wire' AS landing, "partition", "offset", "timestamp" FROM txn_wire
    UNION ALL
    SELECT 'counted_txn_wire', "partition", "offset", "timestamp" FROM counted_txn_wire
),
records AS (
    SELECT landing, "partition", "offset", count(*) - 1 AS copies, min("timestamp") AS t
    FROM envelopes
    GROUP BY ALL
),
steps AS (
    SELECT *, "offset" - coalesce(lag("offset") OVER w, -1) - 1 AS missing
    FROM records
    WINDOW w AS (PARTITION BY landing, "partition" ORDER BY "offset")
),
runs AS (
    SELECT *, count(*) FILTER (missing > 0) OVER (PARTITION BY landing, "partition" ORDER BY "offset") AS run
    FROM steps
)
SELECT
    landing,
    "partition",
    min("offset") AS first_offset,
    max("offset") AS last_offset,
    max(missing)::BIGINT AS missing_before,
    sum(copies)::BIGINT AS n_copies,
    arg_min(t, "offset") AS first_time,
    arg_max(t, "offset") AS last_time
FROM runs
GROUP BY landing, "partition", run
