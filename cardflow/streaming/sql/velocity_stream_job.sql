WITH {decoded_topic}, {topic_late_flags}
SELECT userId, window_start, window_end, count(*)::BIGINT AS txn_count, count(*) > 3 AS is_alert
FROM topic_judged
WHERE NOT is_late
GROUP BY userId, window_start, window_end
