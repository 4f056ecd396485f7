-- Every element of the landed JSON arrays, flattened and judged.
WITH arrays AS (
    SELECT file_id, json_extract(CASE WHEN try(json_type(body)) = 'ARRAY' THEN body END, '$[*]') AS elements
    FROM landing_files
), records AS (
    SELECT file_id, (generate_subscripts(elements, 1) - 1)::INT AS element_no,
        coalesce(unnest(elements)::VARCHAR, 'null') AS payload
    FROM arrays
)
SELECT * FROM {{judged_records}}
