WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
)
SELECT id AS user_id, 'registration' AS source, NULL::VARCHAR AS detail, register_date::TIMESTAMP AS activity_at
FROM users
WHERE register_date IS NOT NULL
UNION ALL
SELECT id, 'transaction', NULL, transaction_date FROM users JOIN user_transactions ON user_id = id
UNION ALL
SELECT id, 'event', event_type, timestamp FROM users JOIN user_events ON user_id = id
UNION ALL
SELECT users.id, platform, ads_id, timestamp FROM users JOIN clicks ON clicks.id = client_id
