WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
totals AS (
    SELECT
        platform,
        date_trunc('week', timestamp)::DATE AS week_start_date,
        ads_id,
        count(DISTINCT id) AS reach,
        count(*) AS total_clicks
    FROM clicks
    WHERE id IS NOT NULL AND ads_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT platform, week_start_date, (row_number() OVER ranking)::INTEGER AS position, ads_id, reach, total_clicks
FROM totals
WINDOW ranking AS (PARTITION BY platform, week_start_date ORDER BY reach DESC, total_clicks DESC, ads_id)
QUALIFY position <= 10
