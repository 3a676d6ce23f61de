WITH {ledger_records}
SELECT location, count(*)::BIGINT AS txn_count
FROM ledger
WHERE location IS NOT NULL
GROUP BY location
