SELECT user_key, count(*) AS events FROM fact_user_actions GROUP BY user_key
