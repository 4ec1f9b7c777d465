WITH members AS (
    SELECT
        id,
        date_trunc('week', register_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM users
),
activity AS (
    SELECT user_id, timestamp::DATE AS active_on FROM user_events
    UNION ALL
    SELECT user_id, transaction_date FROM user_transactions
)
SELECT
    cohort_week,
    ((active_on - cohort_week) // 7)::INTEGER AS week_offset,
    count(DISTINCT id) AS active_users,
    cohort_size,
    active_users / cohort_size AS retention
FROM members
JOIN activity ON user_id = id AND active_on >= cohort_week
GROUP BY cohort_week, week_offset, cohort_size
