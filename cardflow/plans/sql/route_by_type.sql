WITH {ledger_records},
routed AS (
    SELECT *, CASE WHEN lower("type") = 'debit' THEN 'debit' WHEN lower("type") = 'credit' THEN 'credit' END AS branch
    FROM ledger
)
SELECT seq, branch, transactionId, userId, amount
FROM routed
WHERE branch IS NOT NULL
