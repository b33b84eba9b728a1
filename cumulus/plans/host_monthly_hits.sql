-- Per host and month: total, active days and earliest peak day.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
uniq AS (
    SELECT user_id, device_id, event_time, min(host) AS host, min(day) AS day
    FROM ev WHERE user_id IS NOT NULL
    GROUP BY user_id, device_id, event_time
),
hits AS (
    SELECT host, day, count(*) AS value
    FROM uniq WHERE host IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
monthly AS (
    SELECT host, CAST(date_trunc('month', day) AS DATE) AS month_start, day, value
    FROM hits WHERE day <= DATE '2023-02-28'
)
SELECT host, month_start, CAST(sum(value) AS BIGINT) AS total_hits,
       CAST(count(*) FILTER (WHERE value > 0) AS INTEGER) AS active_days,
       arg_min(day, (-value, day)) AS peak_day, CAST(max(value) AS BIGINT) AS peak_hits
FROM monthly
GROUP BY ALL
