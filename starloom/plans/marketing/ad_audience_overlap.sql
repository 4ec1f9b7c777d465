WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY ads_id) AS reach
    FROM (SELECT ads_id, id FROM facebook_ads UNION SELECT ads_id, id FROM instagram_ads)
    WHERE id IS NOT NULL
)
SELECT
    a.ads_id AS ads_id_a,
    b.ads_id AS ads_id_b,
    count(*) AS shared_clients,
    a.reach AS reach_a,
    b.reach AS reach_b,
    count(*) / (a.reach + b.reach - count(*)) AS jaccard
FROM audiences a
JOIN audiences b ON a.id = b.id AND a.ads_id < b.ads_id
GROUP BY a.ads_id, b.ads_id, a.reach, b.reach
HAVING count(*) > 1
