SELECT timestamp::DATE AS event_date, event_type, count(*) AS total_events, max(timestamp) AS last_event_at
FROM user_events
WHERE user_id IN (SELECT id FROM users) AND event_type IS NOT NULL AND event_data IS NOT NULL
GROUP BY ALL
