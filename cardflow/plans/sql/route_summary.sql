WITH {ledger_records}
SELECT
    CASE WHEN lower("type") = 'debit' THEN 'debit' WHEN lower("type") = 'credit' THEN 'credit' ELSE 'unmatched' END
        AS branch,
    count(*)::BIGINT AS n_records
FROM ledger
GROUP BY 1
