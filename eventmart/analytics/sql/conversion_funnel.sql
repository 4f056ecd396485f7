WITH steps AS (
    SELECT user_key, event_timestamp::DATE AS event_date, event_timestamp AS moment, action_type AS step
    FROM fact_user_actions JOIN dim_actions USING (action_key)
), logins AS (
    SELECT *, min(moment) FILTER (step = 'login') OVER (PARTITION BY user_key, event_date) AS login_at FROM steps
), viewings AS (
    SELECT *, min(moment) FILTER (step = 'view_item' AND moment > login_at)
        OVER (PARTITION BY user_key, event_date) AS view_at
    FROM logins
), carts AS (
    SELECT *, min(moment) FILTER (step = 'add_to_cart' AND moment > view_at)
        OVER (PARTITION BY user_key, event_date) AS cart_at
    FROM viewings
)
SELECT event_date, count(DISTINCT user_key) AS login_users,
    count(DISTINCT user_key) FILTER (view_at IS NOT NULL) AS view_users,
    count(DISTINCT user_key) FILTER (cart_at IS NOT NULL) AS cart_users,
    count(DISTINCT user_key) FILTER (step = 'purchase' AND moment > cart_at) AS purchase_users,
    purchase_users / login_users AS conversion_rate
FROM carts
WHERE login_at IS NOT NULL
GROUP BY event_date
