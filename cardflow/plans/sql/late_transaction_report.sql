WITH {ledger_records}, {late_flags}
SELECT seq, "partition", userId, event_time, window_end, stream_time
FROM judged
WHERE is_late
