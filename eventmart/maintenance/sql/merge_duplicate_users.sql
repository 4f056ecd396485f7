WITH unambiguous AS (
    SELECT user_key AS retired_key, min(user_id) AS user_id
    FROM lake_users
    WHERE user_key IS NOT NULL
    GROUP BY user_key
    HAVING count(DISTINCT lake_users.user_id) = 1
)
SELECT retired_key, user_id, min(retired_key) OVER (PARTITION BY user_id) AS kept_key,
    (SELECT count(*) FROM lake_facts WHERE user_key = retired_key) AS facts_moved
FROM unambiguous
QUALIFY retired_key > kept_key
