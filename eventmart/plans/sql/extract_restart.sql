SELECT file_id,
    count(*) FILTER (status = 'ok') AS staged_rows,
    count(*) FILTER (status <> 'ok') AS rejected_rows
FROM landing_files LEFT JOIN {{judged_elements}} USING (file_id)
GROUP BY file_id
