-- Every staging row, and whether its values fit the marts.
SELECT *,
    length(user_id) <= 50 AND length(action_type) <= 50
        AND coalesce(length(device), 0) <= 100 AND coalesce(length(location), 0) <= 100 AS fits
FROM stg_logs
