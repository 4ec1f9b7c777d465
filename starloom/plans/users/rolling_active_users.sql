WITH visits AS (
    SELECT DISTINCT user_id, timestamp::DATE AS seen_on, min(timestamp) OVER (PARTITION BY user_id)::DATE AS first_on
    FROM user_events
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS event_date FROM visits
)
SELECT
    event_date,
    count(DISTINCT user_id) FILTER (seen_on = event_date) AS active_1d,
    count(DISTINCT user_id) FILTER (seen_on > event_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    count(DISTINCT user_id) FILTER (first_on = event_date) AS new_users
FROM calendar
LEFT JOIN visits ON seen_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
