WITH RECURSIVE pairs AS (
    SELECT DISTINCT user_id, user_key FROM lake_users WHERE user_key IS NOT NULL AND user_id IS NOT NULL
), reached AS (
    SELECT user_id, user_key FROM pairs
    UNION
    SELECT reached.user_id, other.user_key
    FROM reached JOIN pairs AS sharer USING (user_key) JOIN pairs AS other ON other.user_id = sharer.user_id
), ids AS (
    SELECT user_id, min(user_key) AS group_key, count(*) AS group_keys FROM reached GROUP BY user_id
)
SELECT user_id, group_key, count(*) OVER (PARTITION BY group_key) AS group_users, group_keys,
    group_users > 1 OR group_keys > 1 AS is_tangled
FROM ids
