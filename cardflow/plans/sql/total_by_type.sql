WITH {ledger_records}
SELECT "type", sum(amount) AS total_amount
FROM ledger
WHERE "type" IS NOT NULL
GROUP BY "type"
