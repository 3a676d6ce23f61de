WITH {decoded_topic}, {topic_late_flags},
alerting AS (
    SELECT date_trunc('hour', window_start) AS hour, userId, window_start
    FROM topic_judged
    WHERE NOT is_late
    GROUP BY userId, window_start
    HAVING count(*) > 3
),
alerts AS (SELECT hour, count(*) AS n FROM alerting GROUP BY hour),
figures AS (
    SELECT
        date_trunc('hour', event_time) AS hour,
        count(*) AS n_records,
        count(*) FILTER (reason IS NOT NULL) AS n_rejected,
        count(DISTINCT userId) FILTER (reason IS NULL) AS n_users,
        coalesce(sum(amount) FILTER (reason IS NULL AND lower(type) = 'debit'), 0.0) AS debit_amount,
        coalesce(sum(amount) FILTER (reason IS NULL AND lower(type) = 'credit'), 0.0) AS credit_amount,
        count(*) FILTER (reason IS NULL AND amount > 25000 AND NOT isnan(amount)) AS n_high_value
    FROM decoded
    GROUP BY ALL
)
SELECT figures.*, coalesce(alerts.n, 0) AS n_velocity_alerts
FROM figures LEFT JOIN alerts USING (hour)
