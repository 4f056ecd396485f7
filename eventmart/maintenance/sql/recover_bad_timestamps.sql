WITH landing_files AS (SELECT * FROM bulk_files), read_again AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,9})?)?[+-]\d{4}')
                THEN try_cast(left(written[:-6], 26) AS TIMESTAMP)
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, '%m/%d/%Y')
            WHEN regexp_full_match(written, '\d{4}/\d\d/\d\d( \d\d:\d\d:\d\d)?')
                THEN try_strptime(written, ['%Y/%m/%d', '%Y/%m/%d %H:%M:%S'])
        END AS stated,
        CASE WHEN stated::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN stated END AS recovered
    FROM {{judged_elements}}
    WHERE status = 'bad_ts'
)
SELECT file_id, element_no, if(recovered IS NULL, 'bad_ts', 'staged') AS outcome, user_id, action_type,
    recovered AS event_timestamp, device, location
FROM read_again
