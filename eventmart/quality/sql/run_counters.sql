SELECT file_name, count(*) AS raw_records,
    count(*) FILTER (status = 'ok') AS ok_records,
    count(*) FILTER (status = 'missing') AS missing_records,
    count(*) FILTER (status = 'bad_ts') AS bad_ts_records,
    count(*) FILTER (status = 'not_object') AS not_object_records,
    (raw_records - ok_records) / raw_records AS reject_rate,
    max(arrived_at) AS last_arrived_at
FROM {{judged_lines}}
GROUP BY file_name
