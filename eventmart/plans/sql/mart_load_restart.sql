WITH loadable AS (SELECT * FROM {{measured_staging}} WHERE NOT is_processed AND fits)
SELECT phase,
    (SELECT count(*) FROM dim_users)
        + loaded * (SELECT count(DISTINCT user_id) FROM loadable ANTI JOIN dim_users USING (user_id)) AS user_rows,
    (SELECT count(*) FROM dim_actions)
        + loaded * (SELECT count(DISTINCT action_type) FROM loadable ANTI JOIN dim_actions USING (action_type))
        AS action_rows,
    (SELECT count(*) FROM fact_user_actions) + loaded * (SELECT count(*) FROM loadable) AS fact_rows,
    (SELECT count(*) FROM stg_logs WHERE is_processed) + loaded * (SELECT count(*) FROM loadable) AS processed_rows,
    (SELECT count(*) FROM stg_logs WHERE NOT is_processed) - loaded * (SELECT count(*) FROM loadable) AS pending_rows
FROM (VALUES ('stopped', 0), ('restarted', 1), ('rerun', 1)) AS phases (phase, loaded)
