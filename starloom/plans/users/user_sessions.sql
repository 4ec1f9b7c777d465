WITH marked AS (
    SELECT
        *,
        coalesce(timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 30 MINUTE, TRUE)
            AS opens
    FROM user_events
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY timestamp))::BIGINT AS session_number FROM marked
)
SELECT
    user_id,
    session_number,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'conversion') AS conversions
FROM numbered
GROUP BY ALL
