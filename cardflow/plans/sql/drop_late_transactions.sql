WITH {ledger_records}, {late_flags}
SELECT seq, "partition", userId, event_time, window_start
FROM judged
WHERE NOT is_late
