WITH {ledger_records}, {late_flags}
SELECT userId, window_start, window_end, count(*)::BIGINT AS txn_count
FROM judged
WHERE NOT is_late
GROUP BY userId, window_start, window_end
HAVING count(*) > 3
