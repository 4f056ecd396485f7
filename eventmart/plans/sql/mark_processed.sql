SELECT user_id, action_type, event_timestamp, device, location,
    CASE WHEN NOT is_processed THEN fits ELSE is_processed END AS is_processed,
    load_ts,
    staged.is_processed IS FALSE AND fits AS was_updated
FROM {{measured_staging}} AS staged
