WITH sizes AS (
    SELECT
        u.id AS user_id,
        (SELECT count(*) FROM user_events e WHERE e.user_id = u.id) AS event_rows,
        (SELECT count(*) FROM user_transactions t WHERE t.user_id = u.id) AS transaction_rows,
        (SELECT count(*) FROM facebook_ads f WHERE f.id = u.client_id) AS facebook_rows,
        (SELECT count(*) FROM instagram_ads i WHERE i.id = u.client_id) AS instagram_rows
    FROM users u
)
SELECT
    *,
    (greatest(event_rows, 1)::HUGEINT * greatest(transaction_rows, 1)
        * greatest(facebook_rows, 1) * greatest(instagram_rows, 1))::DECIMAL(38, 0) AS dim_rows,
    dim_rows / sum(dim_rows) OVER () AS dim_share
FROM sizes
