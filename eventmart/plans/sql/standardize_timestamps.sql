SELECT record_id, event_timestamp FROM {{judged_lines}}
