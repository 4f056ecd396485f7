SELECT user_id, event_timestamp, load_ts, column_name, bad_value, length(bad_value)::INT AS char_count, max_chars
FROM (
    SELECT *, unnest(['user_id', 'action_type', 'device', 'location']) AS column_name,
        unnest([user_id, action_type, device, location]) AS bad_value, unnest([50, 50, 100, 100]) AS max_chars
    FROM stg_logs
    WHERE NOT is_processed
)
WHERE length(bad_value) > max_chars
