WITH {ledger_records}
SELECT
    userId,
    list_reduce(list_prepend(0.0::DOUBLE, list(amount ORDER BY seq)), lambda acc, x: acc * 0.5 + x) AS folded
FROM ledger
WHERE userId IS NOT NULL
GROUP BY userId
