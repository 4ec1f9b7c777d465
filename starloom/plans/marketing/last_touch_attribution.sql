WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
conversions AS (
    SELECT DISTINCT e.user_id, u.client_id, e.timestamp AS converted_at
    FROM user_events e
    JOIN users u ON u.id = e.user_id
    WHERE e.event_type = 'conversion' AND e.timestamp IS NOT NULL
)
SELECT user_id, converted_at, platform, ads_id, timestamp AS clicked_at
FROM conversions
LEFT JOIN clicks
    ON id = client_id AND ads_id IS NOT NULL AND timestamp BETWEEN converted_at - INTERVAL 7 DAY AND converted_at
QUALIFY row_number() OVER (PARTITION BY user_id, converted_at ORDER BY timestamp DESC, platform, ads_id) = 1
