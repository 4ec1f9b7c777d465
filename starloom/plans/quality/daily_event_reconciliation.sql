WITH accounts AS (
    SELECT
        u.id,
        greatest(1, (SELECT count(*) FROM user_transactions t WHERE t.user_id = u.id))
            * greatest(1, (SELECT count(*) FROM facebook_ads f WHERE f.id = u.client_id))
            * greatest(1, (SELECT count(*) FROM instagram_ads i WHERE i.id = u.client_id)) AS copies
    FROM users u
),
classified AS (
    SELECT
        *,
        CASE
            WHEN id IS NULL THEN 'unknown_user'
            WHEN event_type IS NULL THEN 'no_type'
            WHEN event_data IS NULL THEN 'no_payload'
            WHEN NOT json_valid(event_data) THEN 'invalid_payload'
            ELSE 'loaded'
        END AS fate
    FROM user_events
    LEFT JOIN accounts ON id = user_id
)
SELECT
    timestamp::DATE AS event_date,
    event_type,
    count(*) AS source_events,
    count(*) FILTER (fate = 'unknown_user') AS unknown_user,
    count(*) FILTER (fate = 'no_type') AS no_type,
    count(*) FILTER (fate = 'no_payload') AS no_payload,
    count(*) FILTER (fate = 'invalid_payload') AS invalid_payload,
    count(*) FILTER (fate = 'loaded') AS loaded_events,
    sum(if(fate = 'loaded', copies, 0))::BIGINT AS fact_events
FROM classified
GROUP BY 1, 2
