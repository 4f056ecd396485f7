WITH lines AS (
    SELECT *, arrived_at::DATE AS load_date, status = 'ok' AND fits AS is_fact FROM {{judged_lines}}
), dated AS (
    SELECT *,
        min(load_date) FILTER (is_fact) OVER (PARTITION BY user_id) AS user_added_on,
        min(load_date) FILTER (is_fact) OVER (PARTITION BY action_type) AS action_added_on
    FROM lines
), loads AS (
    SELECT load_date, count(*) AS raw_records, count(*) FILTER (status = 'ok') AS staged_rows,
        count(DISTINCT user_id) FILTER (user_added_on = load_date) AS new_users,
        count(DISTINCT action_type) FILTER (action_added_on = load_date) AS new_actions,
        count(*) FILTER (is_fact) AS new_facts
    FROM dated GROUP BY load_date
)
SELECT *,
    (sum(new_users) OVER so_far)::BIGINT AS total_users,
    (sum(new_actions) OVER so_far)::BIGINT AS total_actions,
    (sum(new_facts) OVER so_far)::BIGINT AS total_facts
FROM loads
WINDOW so_far AS (ORDER BY load_date)
