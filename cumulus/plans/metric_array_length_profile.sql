-- Rows per array length, month and metric of both array sets.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
uh AS (
    SELECT user_id, day FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL AND day <= DATE '2023-02-28'
),
uniq AS (
    SELECT user_id, device_id, event_time, min(host) AS host, min(day) AS day
    FROM ev WHERE user_id IS NOT NULL
    GROUP BY user_id, device_id, event_time
),
keys AS (
    SELECT DISTINCT 'site_hits' AS metric_name, CAST(user_id AS VARCHAR) AS k,
           CAST(date_trunc('month', day) AS DATE) AS month_start
    FROM uh
    UNION ALL
    SELECT DISTINCT 'num_host_hits', host, CAST(date_trunc('month', day) AS DATE)
    FROM uniq WHERE host IS NOT NULL AND day IS NOT NULL AND day <= DATE '2023-02-28'
)
SELECT metric_name, month_start,
       CAST(date_diff('day', month_start, least(last_day(month_start), DATE '2023-02-28')) + 1 AS INTEGER)
           AS array_length,
       count(*) AS rows
FROM keys
GROUP BY ALL
