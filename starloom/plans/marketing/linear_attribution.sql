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
touches AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY user_id, converted_at) AS earned
    FROM conversions
    JOIN (SELECT DISTINCT platform, id, ads_id, timestamp FROM clicks WHERE ads_id IS NOT NULL)
        ON id = client_id AND timestamp BETWEEN converted_at - INTERVAL 7 DAY AND converted_at
)
SELECT platform, ads_id, sum(earned) AS credit, count(DISTINCT (user_id, converted_at)) AS touched_conversions
FROM touches
GROUP BY ALL
