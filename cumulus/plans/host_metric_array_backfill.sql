-- Per-host monthly arrays of deduplicated hits through 2023-02-28.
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
months AS (
    SELECT DISTINCT host, CAST(date_trunc('month', day) AS DATE) AS month_start
    FROM hits WHERE day <= DATE '2023-02-28' 
),
slots AS (
    SELECT m.host, m.month_start,
           CAST(unnest(generate_series(m.month_start, least(last_day(m.month_start), DATE '2023-02-28'), INTERVAL 1 DAY)) AS DATE) AS day
    FROM months m
)
SELECT s.host, s.month_start, 'num_host_hits' AS metric_name,
       list(CAST(coalesce(h.value, 0) AS BIGINT) ORDER BY s.day) AS metric_array
FROM slots s LEFT JOIN hits h ON h.host = s.host AND h.day = s.day
GROUP BY ALL
