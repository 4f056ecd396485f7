SELECT date_trunc('hour', event_timestamp) AS hour_start, action_type, count(*) AS events
FROM {{judged_lines}}
WHERE status = 'ok'
GROUP BY ALL
