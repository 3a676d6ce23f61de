WITH {decoded_topic}
SELECT "type", sum(amount) AS total_amount
FROM valid
WHERE "type" IS NOT NULL
GROUP BY "type"
