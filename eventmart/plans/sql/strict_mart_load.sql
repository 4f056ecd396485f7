WITH pending AS (
    SELECT *, load_ts::DATE AS load_date, bool_and(fits) OVER (PARTITION BY load_ts::DATE) AS is_committed
    FROM {{measured_staging}}
    WHERE NOT is_processed
), users AS (
    SELECT min(load_date) AS added_on FROM pending ANTI JOIN dim_users USING (user_id)
    WHERE is_committed GROUP BY user_id
), actions AS (
    SELECT min(load_date) AS added_on FROM pending ANTI JOIN dim_actions USING (action_type)
    WHERE is_committed GROUP BY action_type
), batches AS (
    SELECT load_date, count(*) AS pending_rows, count(*) FILTER (NOT fits) AS offending_rows,
        count(*) FILTER (is_committed) AS new_facts
    FROM pending GROUP BY load_date
)
SELECT load_date, pending_rows, offending_rows,
    CASE WHEN offending_rows = 0 THEN 'committed' ELSE 'rolled_back' END AS outcome,
    (SELECT count(*) FROM users WHERE added_on = load_date) AS new_users,
    (SELECT count(*) FROM actions WHERE added_on = load_date) AS new_actions,
    ((SELECT count(*) FROM fact_user_actions) + sum(new_facts) OVER (ORDER BY load_date))::BIGINT AS total_facts
FROM batches
