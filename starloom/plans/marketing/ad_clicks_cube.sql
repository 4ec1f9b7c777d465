WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
)
SELECT
    grouping(platform, week_start_date, device_type)::INTEGER AS total_level,
    platform,
    week_start_date,
    device_type,
    count(*) AS total_clicks,
    count(DISTINCT id) AS client_count,
    count(DISTINCT ads_id) AS ad_count
FROM (SELECT *, date_trunc('week', timestamp)::DATE AS week_start_date FROM clicks)
GROUP BY CUBE (platform, week_start_date, device_type)
HAVING count(*) > 0
