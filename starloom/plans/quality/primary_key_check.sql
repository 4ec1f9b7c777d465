WITH candidates (table_name, column_name, key_value) AS (
    SELECT 'users', 'id', id FROM users
    UNION ALL
    SELECT 'users', 'client_id', client_id FROM users
    UNION ALL
    SELECT 'facebook_ads', 'id', id FROM facebook_ads
    UNION ALL
    SELECT 'instagram_ads', 'id', id FROM instagram_ads
)
SELECT *, if(key_value IS NULL, 'null', 'repeated') AS violation, count(*) AS row_count
FROM candidates
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
