WITH classes AS (
    SELECT load_ts::DATE AS load_date,
        CASE
            WHEN event_timestamp > load_ts THEN 'future'
            WHEN load_ts::DATE - event_timestamp::DATE <= 1 THEN 'on_time'
            WHEN load_ts::DATE - event_timestamp::DATE <= 7 THEN 'within_week'
            ELSE 'older'
        END AS lateness,
        count(*) AS staged_rows, count(DISTINCT event_timestamp::DATE) AS event_dates,
        min(event_timestamp) AS oldest_event
    FROM stg_logs
    GROUP BY ALL
)
SELECT *, staged_rows / sum(staged_rows) OVER (PARTITION BY load_date) AS share FROM classes
