-- Each day leaves one folder in every table that it adds rows to.
WITH lines AS (
    SELECT *, arrived_at::DATE AS load_date, status = 'ok' AND fits AS is_fact FROM {{judged_lines}}
), stored AS (
    SELECT if(status = 'ok', 'stg_logs', 'quarantine') AS table_name, load_date FROM lines
    UNION ALL SELECT 'fact_user_actions', load_date FROM lines WHERE is_fact
    UNION ALL SELECT 'dim_users', min(load_date) FROM lines WHERE is_fact GROUP BY user_id
    UNION ALL SELECT 'dim_actions', min(load_date) FROM lines WHERE is_fact GROUP BY action_type
    UNION ALL SELECT unnest(['stg_logs', 'quarantine', 'fact_user_actions', 'dim_users', 'dim_actions']), NULL
)
SELECT table_name,
    count(DISTINCT load_date) AS folders_before,
    least(folders_before, 1) AS folders_after,
    if(folders_before > 1, count(load_date), 0) AS rewritten_rows
FROM stored
GROUP BY table_name
