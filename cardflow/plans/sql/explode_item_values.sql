WITH {ledger_records},
items AS (
    SELECT seq, key, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
    FROM ledger
    WHERE len(items) > 0
)
SELECT seq, pos::INTEGER AS pos, key, item.itemId AS itemId, item.name AS name, item.price AS price,
       item.quantity AS quantity
FROM items
