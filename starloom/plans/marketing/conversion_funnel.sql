-- Follows every first click forwards, step by step.
WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
entered AS (
    SELECT ads_id, users.id, min(timestamp) AS clicked_at
    FROM clicks
    JOIN users ON client_id = clicks.id
    WHERE ads_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
logged_in AS (
    SELECT *, (
        SELECT min(timestamp) FROM user_events
        WHERE user_id = id AND event_type = 'login' AND timestamp >= clicked_at
    ) AS login_at
    FROM entered
),
converted AS (
    SELECT *, (
        SELECT min(timestamp) FROM user_events
        WHERE user_id = id AND event_type = 'conversion' AND timestamp >= login_at
    ) AS converted_at
    FROM logged_in
),
paid AS (
    SELECT *, (
        SELECT min(transaction_date) FROM user_transactions
        WHERE user_id = id AND transaction_date >= converted_at::DATE
    ) AS paid_on
    FROM converted
)
SELECT
    ads_id,
    count(*) AS clicked_users,
    count(login_at) AS login_users,
    count(converted_at) AS converted_users,
    count(paid_on) AS paying_users
FROM paid
GROUP BY ads_id
