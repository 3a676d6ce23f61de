envelopes AS (
    SELECT *
    FROM txn_wire
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
payloads AS (
    SELECT
        "partition",
        "offset",
        key AS raw_key,
        value AS raw_value,
        "timestamp" AS event_time,
        value IS NULL OR octet_length(value) = 0 AS is_missing,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE decode(value) END AS s
    FROM envelopes
),
parsed AS (
    SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS j FROM payloads
),
objects AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM parsed
),
typed AS (
    SELECT
        *,
        CASE WHEN is_object THEN j END AS o,
        CASE WHEN is_object THEN json_type(j, '$.amount') END AS amount_type,
        CASE WHEN is_object THEN json_type(j, '$.items') END AS items_type
    FROM objects
),
items_raw AS (
    SELECT *, CASE WHEN items_type = 'ARRAY' THEN json_extract(o, '$.items[*]') END AS item_list FROM typed
),
checked AS (
    SELECT
        *,
        coalesce(len(list_filter(json_keys(o), lambda k: k NOT IN
            ('transactionId', 'userId', 'amount', 'location', 'type', 'items'))) > 0, false) AS top_unknown,
        coalesce(list_bool_or(list_transform(item_list, lambda it:
            json_type(it) = 'OBJECT'
            AND len(list_filter(json_keys(it), lambda k: k NOT IN ('itemId', 'name', 'price', 'quantity'))) > 0
        )), false) AS item_unknown,
        coalesce(list_bool_or(list_transform(item_list, lambda it:
            json_type(it) NOT IN ('OBJECT', 'NULL')
            OR (json_type(it) = 'OBJECT' AND (
                coalesce(json_type(it, '$.itemId') IN ('OBJECT', 'ARRAY'), false)
                OR coalesce(json_type(it, '$.name') IN ('OBJECT', 'ARRAY'), false)
                OR coalesce(json_type(it, '$.price') IN ('BOOLEAN', 'OBJECT', 'ARRAY'), false)
                OR (json_type(it, '$.price') = 'VARCHAR'
                    AND TRY_CAST(json_extract_string(it, '$.price') AS DOUBLE) IS NULL)
                OR coalesce(json_type(it, '$.quantity') IN ('BOOLEAN', 'OBJECT', 'ARRAY'), false)
                OR (json_type(it, '$.quantity') = 'VARCHAR'
                    AND TRY_CAST(json_extract_string(it, '$.quantity') AS DOUBLE) IS NULL)
                OR coalesce(
                    isnan(TRY_CAST(json_extract_string(it, '$.quantity') AS DOUBLE))
                    OR TRY_CAST(json_extract_string(it, '$.quantity') AS DOUBLE) >= 2147483648
                    OR TRY_CAST(json_extract_string(it, '$.quantity') AS DOUBLE) <= -2147483649, false)
            ))
        )), false) AS item_bad,
        coalesce(json_type(o, '$.transactionId') IN ('OBJECT', 'ARRAY'), false)
            OR coalesce(json_type(o, '$.userId') IN ('OBJECT', 'ARRAY'), false)
            OR coalesce(json_type(o, '$.location') IN ('OBJECT', 'ARRAY'), false)
            OR coalesce(json_type(o, '$.type') IN ('OBJECT', 'ARRAY'), false)
            OR coalesce(amount_type IN ('BOOLEAN', 'OBJECT', 'ARRAY'), false)
            OR (amount_type = 'VARCHAR' AND TRY_CAST(json_extract_string(o, '$.amount') AS DOUBLE) IS NULL)
            OR coalesce(items_type NOT IN ('ARRAY', 'NULL'), false) AS top_bad
    FROM items_raw
),
decoded AS (
    SELECT
        "partition",
        "offset",
        decode(raw_key) AS key,
        json_extract_string(o, '$.transactionId') AS transactionId,
        json_extract_string(o, '$.userId') AS userId,
        CASE
            WHEN amount_type IS NULL OR amount_type = 'NULL' THEN 0.0
            ELSE TRY_CAST(json_extract_string(o, '$.amount') AS DOUBLE)
        END AS amount,
        json_extract_string(o, '$.location') AS location,
        json_extract_string(o, '$.type') AS "type",
        list_transform(item_list, lambda it: CASE WHEN json_type(it) = 'NULL' THEN NULL ELSE {
            'itemId': json_extract_string(it, '$.itemId'),
            'name': json_extract_string(it, '$.name'),
            'price': coalesce(TRY_CAST(json_extract_string(it, '$.price') AS DOUBLE), 0.0),
            'quantity': coalesce(trunc(TRY_CAST(json_extract_string(it, '$.quantity') AS DOUBLE)), 0)::INTEGER
        } END) AS items,
        event_time,
        raw_key,
        raw_value,
        CASE
            WHEN is_missing THEN 'null_or_empty'
            WHEN j IS NULL THEN 'malformed_json'
            WHEN NOT is_object THEN 'not_an_object'
            WHEN top_unknown OR item_unknown THEN 'unknown_field'
            WHEN top_bad OR item_bad THEN 'bad_value'
        END AS reason
    FROM checked
),
valid AS (
    SELECT * FROM decoded WHERE reason IS NULL
)
