WITH payments AS (
    SELECT
        user_id,
        register_date,
        transaction_date AS paid_on,
        nullif(paid_on - lag(paid_on) OVER (PARTITION BY user_id ORDER BY paid_on), 0) AS gap,
        max(paid_on) OVER () AS latest
    FROM user_transactions
    JOIN users ON id = user_id
    WHERE transaction_date IS NOT NULL
)
SELECT
    user_id,
    count(*) AS total_transactions,
    count(DISTINCT paid_on) AS transaction_days,
    min(paid_on) AS first_date,
    max(paid_on) AS last_date,
    (first_date - register_date)::INTEGER AS days_to_first,
    (latest - last_date)::INTEGER AS recency_days,
    max(gap)::INTEGER AS longest_gap_days
FROM payments
GROUP BY user_id, register_date, latest
