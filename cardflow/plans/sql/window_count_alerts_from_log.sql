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
),
latest AS (
    SELECT userId, window_start, any_value(window_end) AS window_end, arg_max(txn_count, "offset") AS txn_count
    FROM records
    GROUP BY userId, window_start
)
SELECT * FROM latest WHERE txn_count > 3
