-- Compares a full build of the first batch with one of everything.
WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
first_load AS (
    SELECT date_trunc('week', clicks.timestamp)::DATE AS week_start_date, ads_id, device_type, count(*) AS total
    FROM clicks
    LEFT JOIN users account ON account.client_id = clicks.id
    LEFT JOIN user_events event ON event.user_id = account.id AND event.received_at < DATE '2025-03-01'
    WHERE clicks.received_at < DATE '2025-03-01'
    GROUP BY ALL
),
everything AS (
    SELECT date_trunc('week', clicks.timestamp)::DATE AS week_start_date, ads_id, device_type, count(*) AS total
    FROM clicks
    LEFT JOIN users account ON account.client_id = clicks.id
    LEFT JOIN user_events event ON event.user_id = account.id
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY f.total IS NULL, e.week_start_date, e.ads_id, e.device_type) AS ad_id,
    e.week_start_date,
    e.ads_id,
    e.device_type,
    e.total AS total_clicks,
    e.total AS total_impressions,
    CASE WHEN f.total IS NULL THEN 'inserted' WHEN f.total = e.total THEN 'unchanged' ELSE 'updated' END AS change_type
FROM everything e
LEFT JOIN first_load f
    ON f.week_start_date IS NOT DISTINCT FROM e.week_start_date
    AND f.ads_id IS NOT DISTINCT FROM e.ads_id
    AND f.device_type IS NOT DISTINCT FROM e.device_type
