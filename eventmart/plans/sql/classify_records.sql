SELECT record_id, status FROM {{judged_lines}}
