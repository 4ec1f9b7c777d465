WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) + INTERVAL 60 SECOND AS opens
    FROM clicks
    WHERE id IS NOT NULL AND timestamp IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY id ORDER BY timestamp) AS run FROM marked
)
SELECT
    id AS client_id,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    count(*) AS total_clicks,
    count(*) FILTER (platform = 'facebook') AS facebook_clicks
FROM numbered
GROUP BY id, run
HAVING count(*) >= 5
