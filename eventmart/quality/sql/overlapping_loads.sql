WITH sightings AS (
    SELECT DISTINCT load_ts, user_id, action_type, event_timestamp, device, location FROM stg_logs
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY load_ts) AS run_events FROM sightings
)
SELECT a.load_ts AS earlier_load_ts, b.load_ts AS later_load_ts, count(*) AS shared_events,
    a.run_events AS earlier_events, count(*) / a.run_events AS overlap_share
FROM sized AS a JOIN sightings AS b
    ON a.user_id = b.user_id AND a.action_type = b.action_type AND a.event_timestamp = b.event_timestamp
    AND a.device IS NOT DISTINCT FROM b.device AND a.location IS NOT DISTINCT FROM b.location
    AND a.load_ts < b.load_ts
GROUP BY a.load_ts, b.load_ts, a.run_events
