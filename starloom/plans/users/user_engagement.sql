WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
entries AS (
    SELECT user_id, 'transaction' AS source, NULL AS event_type, transaction_date::TIMESTAMP AS moment
    FROM user_transactions
    UNION ALL
    SELECT user_id, 'event', event_type, timestamp FROM user_events
    UNION ALL
    SELECT users.id, 'click', NULL, timestamp FROM users JOIN clicks ON clicks.id = client_id
)
SELECT
    id AS user_id,
    coalesce(max(moment) FILTER (event_type = 'login'), register_date) AS last_login,
    greatest(max(moment), register_date) AS last_activity,
    count(*) FILTER (source = 'transaction') AS total_transactions,
    count(*) FILTER (source = 'click') AS total_ads_clicks,
    count(*) FILTER (source = 'event') AS total_events,
    (count(source) / 3)::DECIMAL(20, 2) AS engagement_score
FROM users
LEFT JOIN entries ON entries.user_id = id
GROUP BY id, register_date
