SELECT
    event_type,
    CASE
        WHEN event_data IS NULL THEN 'missing'
        WHEN NOT json_valid(event_data) THEN 'invalid'
        WHEN json_type(event_data) = 'VARCHAR' THEN 'string'
        WHEN json_type(event_data) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(event_data))
        ELSE 'number'
    END AS json_kind,
    count(*) AS row_count,
    max(length(event_data))::INTEGER AS max_length
FROM user_events
GROUP BY ALL
