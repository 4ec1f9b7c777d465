WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
first_clicks AS (
    SELECT * FROM clicks
    WHERE ads_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp, platform, ads_id) = 1
),
last_events AS (
    SELECT * FROM user_events
    WHERE event_type IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, event_type DESC) = 1
)
SELECT
    u.id AS user_id,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name,
    CASE
        WHEN dob <= register_date
        THEN (strftime(register_date, '%Y%m%d')::INTEGER - strftime(dob, '%Y%m%d')::INTEGER) // 10000
    END AS age,
    c.platform AS first_platform,
    c.ads_id AS first_ads_id,
    c.timestamp AS first_click_at,
    e.event_type AS last_event_type,
    e.timestamp AS last_event_at
FROM users u
LEFT JOIN first_clicks c ON c.id = u.client_id
LEFT JOIN last_events e ON e.user_id = u.id
