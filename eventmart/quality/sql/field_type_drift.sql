WITH fields AS (
    SELECT arrived_at::DATE AS arrival_date, doc,
        unnest(['user_id', 'action_type', 'timestamp', 'metadata', 'metadata.device', 'metadata.location'])
            AS field_name
    FROM {{judged_lines}}
    WHERE doc IS NOT NULL
), counted AS (
    SELECT arrival_date, field_name,
        CASE
            WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
        END AS json_type,
        count(*) AS records
    FROM (SELECT *, json_type(doc, '$.' || field_name) AS kind FROM fields)
    GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY arrival_date, field_name) AS share FROM counted
