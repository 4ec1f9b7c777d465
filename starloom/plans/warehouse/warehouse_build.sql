WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
)
SELECT 'dim_user' AS table_name, coalesce(sum(
    greatest(1, (SELECT count(*) FROM user_events WHERE user_id = u.id))
    * greatest(1, (SELECT count(*) FROM user_transactions WHERE user_id = u.id))
    * greatest(1, (SELECT count(*) FROM facebook_ads WHERE id = u.client_id))
    * greatest(1, (SELECT count(*) FROM instagram_ads WHERE id = u.client_id))
), 0)::BIGINT AS row_count
FROM users u
UNION ALL
SELECT 'dim_ads', count(*) FROM clicks
UNION ALL
SELECT 'fact_user_performance', count(*) FROM users
UNION ALL
SELECT 'fact_ads_performance', count(*) FROM (SELECT DISTINCT ads_id FROM clicks)
UNION ALL
SELECT 'fact_daily_event_performance', count(*)
FROM (
    SELECT DISTINCT timestamp::DATE, event_type
    FROM user_events
    WHERE user_id IN (SELECT id FROM users) AND event_type IS NOT NULL AND json_valid(event_data)
)
UNION ALL
SELECT 'fact_weekly_ads_performance', count(*)
FROM (SELECT DISTINCT date_trunc('week', timestamp), ads_id, device_type FROM clicks)
