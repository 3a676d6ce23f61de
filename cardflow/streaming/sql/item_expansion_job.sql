WITH {decoded_topic},
exploded AS (
    SELECT "partition", "offset", transactionId AS key, unnest(items) AS item,
           generate_subscripts(items, 1) - 1 AS pos
    FROM valid
    WHERE len(items) > 0
)
SELECT "partition", "offset", pos::INTEGER AS pos, key, item.itemId AS itemId, item.name AS name,
       item.price AS price, item.quantity AS quantity
FROM exploded
