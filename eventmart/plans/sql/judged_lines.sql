-- Every raw line, flattened and judged.
WITH records AS (SELECT * FROM raw_logs)
SELECT * FROM {{judged_records}}
