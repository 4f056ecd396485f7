WITH taken AS (
    SELECT status FROM {{judged_elements}} WHERE status = 'ok'
    UNION ALL
    SELECT status FROM {{quarantine_landed_records}}
), extracted AS (
    SELECT (SELECT count(*) FROM landing_files) AS files,
        count(*) AS raw_records,
        count(*) FILTER (status = 'ok') AS staged_rows,
        count(*) FILTER (status <> 'ok') AS rejected_rows,
        count(*) FILTER (status = 'missing') AS missing,
        count(*) FILTER (status = 'bad_ts') AS bad_ts,
        count(*) FILTER (status = 'not_object') AS not_object,
        count(*) FILTER (status = 'bad_file') AS bad_file,
        count(*) FILTER (status = 'too_large') AS too_large,
        count(*) FILTER (status = 'too_long') AS too_long
    FROM taken
    HAVING files > 0
), loaded AS (
    SELECT count(DISTINCT user_id) FILTER (new_user) AS new_users,
        count(DISTINCT action_type) FILTER (new_action) AS new_actions,
        count(*) AS new_facts,
        (SELECT count(*) FROM {{measured_staging}} WHERE NOT is_processed AND NOT fits)
            + (SELECT count(*) FROM {{judged_elements}} WHERE status = 'ok' AND NOT fits) AS held_back_rows,
        (SELECT bad_rows FROM {{dq_null_fact_keys}} WHERE table_name = 'fact_user_actions') AS null_key_facts
    FROM {{daily_activity_load}}
)
SELECT 'extract' AS job, * FROM (UNPIVOT extracted ON COLUMNS(*) INTO NAME counter VALUE value)
UNION ALL
SELECT 'mart_load', * FROM (UNPIVOT loaded ON COLUMNS(*) INTO NAME counter VALUE value)
