WITH {decoded_topic}, {topic_late_flags}
SELECT "partition", "offset", userId, event_time AS "timestamp", window_end, stream_time
FROM topic_judged
WHERE is_late
