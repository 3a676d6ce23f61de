WITH {decoded_topic},
fresh AS (
    SELECT "type", sum(amount) AS new_total, max(event_time) AS new_at
    FROM valid
    WHERE "type" IS NOT NULL
    GROUP BY "type"
)
SELECT
    coalesce(s."type", f."type") AS "type",
    coalesce(s.total_amount, 0.0) + coalesce(f.new_total, 0.0) AS total_amount,
    greatest(s.updated_at, f.new_at) AS updated_at
FROM type_total_store s
FULL OUTER JOIN fresh f ON s."type" = f."type"
