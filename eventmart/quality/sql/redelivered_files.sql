SELECT file_id,
    first_value(file_id) OVER by_arrival AS first_file_id,
    row_number() OVER by_arrival AS delivery_no,
    count(*) OVER (PARTITION BY body) AS deliveries,
    delivery_no > 1 AS is_repeat
FROM landing_files
WINDOW by_arrival AS (PARTITION BY body ORDER BY arrived_at, file_id)
