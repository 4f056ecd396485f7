WITH compared AS (
    SELECT fact_key, count(truth.fact_key) AS true_rows, count(present) AS lake_rows,
        min(concat_ws(',',
            CASE WHEN truth.user_key IS DISTINCT FROM lake.user_key THEN 'user_key' END,
            CASE WHEN truth.action_key IS DISTINCT FROM lake.action_key THEN 'action_key' END,
            CASE WHEN truth.event_timestamp IS DISTINCT FROM lake.event_timestamp THEN 'event_timestamp' END,
            CASE WHEN truth.device IS DISTINCT FROM lake.device THEN 'device' END,
            CASE WHEN truth.location IS DISTINCT FROM lake.location THEN 'location' END
        )) AS differing
    FROM fact_user_actions AS truth FULL JOIN (SELECT *, 1 AS present FROM lake_facts) AS lake USING (fact_key)
    GROUP BY ALL
)
SELECT fact_key,
    CASE
        WHEN lake_rows = 0 THEN 'insert'
        WHEN true_rows = 0 THEN 'delete'
        WHEN lake_rows > 1 THEN 'collapse'
        WHEN differing <> '' THEN 'update'
    END AS change_kind,
    lake_rows,
    CASE WHEN change_kind = 'update' THEN differing END AS changed_columns
FROM compared
WHERE change_kind IS NOT NULL
