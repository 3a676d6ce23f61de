WITH {ledger_records}
SELECT
    seq,
    "type",
    sum(amount) OVER (PARTITION BY "type" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS running_total
FROM ledger
WHERE "type" IS NOT NULL
