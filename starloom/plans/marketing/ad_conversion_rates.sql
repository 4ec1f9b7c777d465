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
),
classified AS (
    SELECT
        ads_id,
        translate(trim(device_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelled,
        EXISTS (
            FROM conversions
            WHERE client_id = c.id AND converted_at BETWEEN c.timestamp AND c.timestamp + INTERVAL 7 DAY
        ) AS converts
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM clicks) c
    WHERE ads_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT
    ads_id,
    if(spelled IN ('desktop', 'android', 'ios'), spelled, 'other') AS device,
    count(*) AS total_clicks,
    count(*) FILTER (converts) AS converted_clicks,
    converted_clicks / total_clicks AS conversion_rate
FROM classified
GROUP BY 1, 2
