WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
)
SELECT
    row_number() OVER (ORDER BY platform, received_at, timestamp, id, ads_id, device_type, device_id) AS click_id,
    platform,
    id AS client_id,
    ads_id,
    device_type,
    device_id,
    timestamp,
    received_at
FROM clicks
