-- Sets grow by one action at a time, as (basket, set) rows, for as long as they stay frequent.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_key, event_timestamp::DATE) AS basket, action_type
    FROM fact_user_actions JOIN dim_actions USING (action_key)
), contained AS (
    SELECT basket, [action_type] AS action_set, count(*) OVER (PARTITION BY action_type) AS baskets,
        max(basket) OVER () AS total
    FROM items
    UNION ALL
    SELECT basket, list_append(action_set, action_type), count(*) OVER (PARTITION BY action_set, action_type), total
    FROM contained JOIN items USING (basket)
    WHERE baskets * 50 >= total AND action_type > action_set[-1]
)
SELECT DISTINCT action_set, len(action_set)::INT AS set_size, baskets, baskets / total AS support
FROM contained
WHERE baskets * 50 >= total
