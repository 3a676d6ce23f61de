WITH {ledger_records}
SELECT
    seq,
    location,
    count(*) OVER (PARTITION BY location ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
        AS running_count
FROM ledger
WHERE location IS NOT NULL
