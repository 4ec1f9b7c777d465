WITH days AS (
    SELECT
        timestamp::DATE AS event_date,
        event_type,
        count(*) AS total_events,
        count(DISTINCT user_id) AS active_users,
        max(if(received_at < DATE '2025-03-01', 1, 2)) AS latest_load
    FROM user_events
    WHERE user_id IN (SELECT id FROM users) AND event_type IS NOT NULL AND event_data IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (latest_load), max(latest_load) OVER (PARTITION BY event_date) AS load_number FROM days
