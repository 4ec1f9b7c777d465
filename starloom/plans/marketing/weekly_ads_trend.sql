WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
counts AS (
    SELECT ads_id, date_trunc('week', timestamp)::DATE AS week_start_date, count(*) AS n
    FROM clicks
    WHERE ads_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
calendar (ads_id, week_start_date) AS (
    SELECT ads_id, unnest(generate_series(min(week_start_date), max(week_start_date), INTERVAL 7 DAY))::DATE
    FROM counts
    GROUP BY ads_id
)
SELECT
    ads_id,
    week_start_date,
    coalesce(n, 0) AS total_clicks,
    total_clicks - lag(total_clicks) OVER weeks AS click_change,
    avg(total_clicks) OVER (weeks ROWS 3 PRECEDING) AS mean_4_weeks,
    (sum(total_clicks) OVER weeks)::BIGINT AS running_clicks
FROM calendar
LEFT JOIN counts USING (ads_id, week_start_date)
WINDOW weeks AS (PARTITION BY ads_id ORDER BY week_start_date)
