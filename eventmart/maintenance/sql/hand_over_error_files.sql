SELECT arrived_at::DATE AS run_date, user_id, action_type, timestamp_text, device, location,
    'Missing user_id or action_type' AS error_reason
FROM {{judged_elements}} JOIN landing_files USING (file_id)
WHERE status = 'missing'
