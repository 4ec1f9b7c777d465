WITH RECURSIVE sightings AS (
    SELECT id, device_id FROM facebook_ads WHERE id IS NOT NULL
    UNION
    SELECT id, device_id FROM instagram_ads WHERE id IS NOT NULL
),
reachable (client_id, other) AS (
    SELECT id, id FROM sightings
    UNION
    SELECT client_id, there.id
    FROM reachable
    JOIN sightings here ON here.id = other AND trim(here.device_id, '0') <> ''
    JOIN sightings there ON there.device_id = here.device_id
)
SELECT client_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY client_id
