-- Every stored reject, flattened and judged as it stands now.
WITH records AS (SELECT * FROM error_records)
SELECT * FROM {{judged_records}}
