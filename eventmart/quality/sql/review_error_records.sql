SELECT CASE WHEN status = 'missing' THEN missing_fields ELSE status END AS problem, device,
    count(*) AS records, count(DISTINCT payload) AS distinct_payloads,
    min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at
FROM {{judged_rejects}}
GROUP BY ALL
