WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
)
SELECT platform, ads_id, c.timestamp AS clicked_at, user_id, e.timestamp AS converted_at
FROM clicks c
JOIN users u ON u.client_id = c.id
JOIN user_events e ON e.user_id = u.id AND e.timestamp BETWEEN c.timestamp AND c.timestamp + INTERVAL 24 HOUR
WHERE e.event_type = 'conversion'
