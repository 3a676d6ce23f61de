WITH {ledger_records}
SELECT
    seq,
    userId,
    count(*) OVER (PARTITION BY userId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
        AS running_count
FROM ledger
WHERE userId IS NOT NULL
