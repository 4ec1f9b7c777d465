WITH arrivals AS (
    SELECT 'user_events' AS table_name, timestamp, received_at FROM user_events
    UNION ALL
    SELECT 'facebook_ads', timestamp, received_at FROM facebook_ads
    UNION ALL
    SELECT 'instagram_ads', timestamp, received_at FROM instagram_ads
),
delays AS (
    SELECT *, epoch_us(received_at) - epoch_us(timestamp) AS delay FROM arrivals
)
SELECT
    table_name,
    received_at::DATE AS received_date,
    count(*) AS row_count,
    count(*) - count(timestamp) AS untimed_rows,
    count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 3600000000) AS late_rows,
    list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay_us,
    max(delay) AS max_delay_us,
    count(DISTINCT timestamp::DATE) FILTER (timestamp::DATE < received_at::DATE) AS reopened_days
FROM delays
GROUP BY 1, 2
