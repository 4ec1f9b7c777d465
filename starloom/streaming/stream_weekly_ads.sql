WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
combinations AS (
    SELECT clicks.*, event.event_type
    FROM clicks
    LEFT JOIN users account ON account.client_id = clicks.id
    LEFT JOIN user_events event ON event.user_id = account.id
)
SELECT
    date_trunc('week', timestamp)::DATE AS week_start_date,
    ads_id,
    device_type,
    count(*) AS total_clicks,
    total_clicks AS total_impressions
FROM combinations
GROUP BY 1, 2, 3
