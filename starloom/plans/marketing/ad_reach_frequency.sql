WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY ads_id, id) AS frequency
    FROM clicks
    WHERE id IS NOT NULL AND ads_id IS NOT NULL
)
SELECT
    ads_id,
    count(*) AS total_clicks,
    count(DISTINCT id) AS reach,
    reach - count(DISTINCT id) FILTER (platform = 'instagram') AS facebook_only,
    reach - count(DISTINCT id) FILTER (platform = 'facebook') AS instagram_only,
    reach - facebook_only - instagram_only AS both_platforms,
    count(DISTINCT id) FILTER (frequency > 1) AS repeat_clients,
    max(frequency) AS max_frequency
FROM counted
GROUP BY ads_id
