WITH join_keys (table_name, key_value) AS (
    SELECT 'user_events', user_id FROM user_events
    UNION ALL
    SELECT 'user_transactions', user_id FROM user_transactions
    UNION ALL
    SELECT 'facebook_ads', id FROM facebook_ads
    UNION ALL
    SELECT 'instagram_ads', id FROM instagram_ads
)
SELECT
    table_name,
    key_value,
    count(*) AS estimated_rows,
    sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS keyed_rows
FROM join_keys
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
QUALIFY estimated_rows * 100 >= keyed_rows
