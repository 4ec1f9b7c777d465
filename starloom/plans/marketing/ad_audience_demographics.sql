WITH clicks AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads
    UNION ALL
    SELECT 'instagram', * FROM instagram_ads
),
audiences AS (
    SELECT DISTINCT ads_id, users.id, gender, year(register_date) - year(dob) AS age
    FROM clicks
    JOIN users ON client_id = clicks.id
    WHERE ads_id IS NOT NULL
)
SELECT
    ads_id,
    gender,
    if(age BETWEEN 0 AND 99, age // 10 * 10, NULL)::INTEGER AS age_band,
    count(*) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY ads_id) AS audience_share
FROM audiences
GROUP BY 1, 2, 3
