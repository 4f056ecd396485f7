-- Flattens and judges the JSON text in records.payload; the including statement defines records.
WITH parsed AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END::JSON AS doc FROM records
), flat AS (
    SELECT *,
        doc ->> '$.user_id' AS user_id,
        doc ->> '$.action_type' AS action_type,
        doc ->> '$.timestamp' AS timestamp_text,
        doc ->> '$.metadata.device' AS device,
        doc ->> '$.metadata.location' AS location,
        CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN trim(timestamp_text, ' ') END AS written,
        CASE WHEN json_type(doc, '$.timestamp') LIKE '%BIGINT' THEN try_cast(timestamp_text AS HUGEINT) END AS nanos,
        array_to_string([
            field FOR field IN ['user_id', 'action_type', 'timestamp']
            IF regexp_full_match(coalesce((doc -> field)::VARCHAR, 'null'), 'null|false|""|-?0(\.0+)?|\[\]|\{\}')
        ], ',') AS missing_fields
    FROM parsed
), timed AS (
    SELECT *,
        CASE
            WHEN nanos <> 0 THEN try(make_timestamp(((nanos - (nanos % 1000 + 1000) % 1000) // 1000)::BIGINT))
            WHEN regexp_full_match(
                written, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)?)?'
            ) THEN try_cast(left(regexp_replace(written, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP)
            WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}') THEN try_strptime(written, '%m/%d/%Y')
            WHEN regexp_full_match(written, '\d\d/\d\d/\d{4} \d\d?:\d\d [AP]M')
                THEN try_strptime(written, '%m/%d/%Y %I:%M %p')
            WHEN regexp_full_match(written, '[A-Z][a-z]{2} \d\d?, \d{4}') THEN try_strptime(written, '%b %d, %Y')
            WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d')
        END AS moment,
        CASE WHEN moment::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN moment END AS event_timestamp
    FROM flat
)
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN missing_fields <> '' THEN 'missing'
        WHEN event_timestamp IS NULL THEN 'bad_ts'
        ELSE 'ok'
    END AS status,
    length(user_id) <= 50 AND length(action_type) <= 50
        AND coalesce(length(device), 0) <= 100 AND coalesce(length(location), 0) <= 100 AS fits
FROM timed
