WITH counts AS (
    SELECT event_type, timestamp::DATE AS event_date, count(*) AS n
    FROM user_events
    WHERE event_type IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
calendar (event_type, event_date) AS (
    SELECT
        event_type,
        unnest((SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM counts))::DATE
    FROM (SELECT DISTINCT event_type FROM counts)
),
baselines AS (
    SELECT
        event_type,
        event_date,
        coalesce(n, 0) AS total_events,
        avg(total_events) OVER earlier AS baseline_mean,
        stddev_pop(total_events) OVER earlier AS baseline_stddev
    FROM calendar
    LEFT JOIN counts USING (event_type, event_date)
    WINDOW earlier AS (PARTITION BY event_type ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 28
)
SELECT
    *,
    CASE
        WHEN round(abs(total_events - baseline_mean) - 3 * baseline_stddev, 9) <= 0 THEN 'none'
        WHEN total_events > baseline_mean THEN 'high'
        ELSE 'low'
    END AS anomaly
FROM baselines
