WITH keyed AS (
    SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key
    FROM users
    WHERE contains(email, '@')
)
SELECT
    id AS user_id,
    email_key,
    first_value(id) OVER (PARTITION BY email_key ORDER BY register_date NULLS LAST, id) AS primary_user_id,
    count(*) OVER (PARTITION BY email_key) AS account_count
FROM keyed
QUALIFY account_count > 1
