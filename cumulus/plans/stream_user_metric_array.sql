-- Final streamed per-user arrays: whole months of daily hits.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
hits AS (
    SELECT user_id, day, count(*) AS value
    FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', day) AS DATE) AS month_start
    FROM hits WHERE day <= DATE '2023-02-28' 
),
slots AS (
    SELECT m.user_id, m.month_start,
           CAST(unnest(generate_series(m.month_start, last_day(m.month_start), INTERVAL 1 DAY)) AS DATE) AS day
    FROM months m
)
SELECT s.user_id, s.month_start, 'site_hits' AS metric_name,
       list(CAST(coalesce(h.value, 0) AS BIGINT) ORDER BY s.day) AS metric_array
FROM slots s LEFT JOIN hits h ON h.user_id = s.user_id AND h.day = s.day
GROUP BY ALL
