WITH names (column_name) AS (VALUES ('user_id'), ('action_type'), ('device'), ('location')), cells AS (
    SELECT unnest(['user_id', 'action_type', 'device', 'location']) AS column_name,
        unnest([user_id, action_type, device, location]) AS value
    FROM stg_logs
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS frequency FROM cells
)
SELECT column_name, count(frequency) AS total_rows, count(frequency) - count(value) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_rows,
    count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_chars,
    first(value ORDER BY frequency DESC, value) AS top_value, coalesce(max(frequency), 0) AS top_rows
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name
