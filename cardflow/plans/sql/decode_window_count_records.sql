WITH envelopes AS (
    SELECT *
    FROM window_count_wire
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
parts AS (
    SELECT
        *,
        CASE WHEN octet_length(key) >= 9 THEN ('0x' || right(hex(key), 16))::UBIGINT END AS start_ms
    FROM envelopes
)
SELECT
    "partition",
    "offset",
    decode(unhex(left(hex(key), 2 * (octet_length(key) - 8)))) AS userId,
    make_timestamp(start_ms::BIGINT * 1000)::TIMESTAMPTZ AS window_start,
    make_timestamp((start_ms::BIGINT + 10000) * 1000)::TIMESTAMPTZ AS window_end,
    ('0x' || hex(value))::UBIGINT::BIGINT AS txn_count,
    "timestamp"
FROM parts
WHERE start_ms IS NOT NULL AND start_ms % 10000 = 0 AND octet_length(value) = 8
