WITH {ledger_records}
SELECT userId, count(*)::BIGINT AS txn_count
FROM ledger
WHERE userId IS NOT NULL
GROUP BY userId
