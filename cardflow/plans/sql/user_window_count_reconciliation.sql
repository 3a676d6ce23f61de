WITH txn_wire AS (SELECT * FROM counted_txn_wire), {decoded_topic}, {topic_late_flags},
recount AS (
    SELECT userId, window_start, window_end, count(*) AS n FROM topic_judged WHERE NOT is_late GROUP BY ALL
),
in_log AS (
    WITH parts AS (
        SELECT
            *,
            CASE WHEN octet_length(key) >= 9 THEN ('0x' || right(hex(key), 16))::UBIGINT END AS start_ms
        FROM window_count_wire
    ),
    records AS (
        SELECT
            "partition",
            "offset",
            decode(unhex(left(hex(key), 2 * (octet_length(key) - 8)))) AS userId,
            make_timestamp(start_ms::BIGINT * 1000)::TIMESTAMPTZ AS window_start,
            make_timestamp((start_ms::BIGINT + 10000) * 1000)::TIMESTAMPTZ AS window_end,
            ('0x' || hex(value))::UBIGINT::BIGINT AS txn_count
        FROM parts
        WHERE start_ms IS NOT NULL AND start_ms % 10000 = 0 AND octet_length(value) = 8
    )
    SELECT userId, window_start, any_value(window_end) AS window_end, arg_max(txn_count, "offset") AS txn_count
    FROM records
    GROUP BY userId, window_start
)
SELECT userId, window_start, coalesce(r.window_end, l.window_end) AS window_end, r.n AS recounted, l.txn_count AS in_topic,
    CASE WHEN r.n IS NULL THEN 'missing_in_recount' WHEN l.txn_count IS NULL THEN 'missing_in_topic'
        WHEN r.n = l.txn_count THEN 'match' ELSE 'differs' END AS status
FROM recount r FULL JOIN in_log l USING (userId, window_start)
