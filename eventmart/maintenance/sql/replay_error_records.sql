WITH outcomes AS (
    SELECT *,
        CASE
            WHEN status <> 'ok' THEN status
            WHEN error_id = min(error_id) OVER (PARTITION BY payload) THEN 'staged'
            ELSE 'repeat'
        END AS outcome
    FROM {{judged_rejects}}
)
SELECT error_id, entries.outcome, user_id, action_type, event_timestamp, device, location
FROM (SELECT error_id, outcome FROM outcomes) AS entries
    LEFT JOIN (SELECT * FROM outcomes WHERE outcome = 'staged') USING (error_id)
