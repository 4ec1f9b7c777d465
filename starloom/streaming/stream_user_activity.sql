SELECT
    user_id,
    count(*) AS total_events,
    max(timestamp) FILTER (event_type = 'login') AS last_login,
    max(timestamp) AS last_event_at,
    first(event_type ORDER BY timestamp DESC, event_type DESC NULLS LAST) FILTER (timestamp IS NOT NULL)
        AS last_event_type
FROM user_events
WHERE user_id IS NOT NULL
GROUP BY user_id
