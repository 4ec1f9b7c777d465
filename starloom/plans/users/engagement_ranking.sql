WITH totals AS (
    SELECT
        u.id,
        (SELECT count(*) FROM user_events WHERE user_id = u.id)
            + (SELECT count(*) FROM user_transactions WHERE user_id = u.id)
            + (SELECT count(*) FROM facebook_ads WHERE id = u.client_id)
            + (SELECT count(*) FROM instagram_ads WHERE id = u.client_id) AS activity
    FROM users u
)
SELECT
    id AS user_id,
    activity,
    rank() OVER (ORDER BY activity DESC) AS activity_rank,
    (1 + 10 * (activity_rank - 1) // count(*) OVER ())::INTEGER AS decile
FROM totals
