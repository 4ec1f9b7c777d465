WITH orphans (table_name, key_value) AS (
    SELECT 'user_events', user_id FROM user_events ANTI JOIN users ON users.id = user_id
    UNION ALL
    SELECT 'user_transactions', user_id FROM user_transactions ANTI JOIN users ON users.id = user_id
    UNION ALL
    SELECT 'facebook_ads', feed.id FROM facebook_ads feed ANTI JOIN users ON client_id = feed.id
    UNION ALL
    SELECT 'instagram_ads', feed.id FROM instagram_ads feed ANTI JOIN users ON client_id = feed.id
)
SELECT table_name, key_value, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
