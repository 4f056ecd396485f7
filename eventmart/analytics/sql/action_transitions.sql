SELECT from_action, to_action, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS probability,
    median(gap_micros) / 1000000 AS median_gap_seconds
FROM {{session_steps}}
WHERE to_action IS NOT NULL
GROUP BY from_action, to_action
