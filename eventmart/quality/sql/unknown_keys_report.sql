WITH lines AS {{judged_lines}}, sightings AS (
    SELECT 'record' AS scope, unnest(list_distinct(json_keys(doc))) AS key_name, arrived_at FROM lines
    UNION ALL
    SELECT 'metadata', unnest(list_distinct(json_keys(doc, '$.metadata'))), arrived_at FROM lines
)
SELECT scope, key_name, count(*) AS records,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM sightings
WHERE CASE scope
    WHEN 'record' THEN key_name NOT IN ('user_id', 'action_type', 'timestamp', 'metadata')
    ELSE key_name NOT IN ('device', 'location')
END
GROUP BY ALL
