-- Signed-in requests per calendar day, 0 on days without any.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
daily AS (
    SELECT day, count(*) AS value
    FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL AND day <= DATE '2023-02-28'
    GROUP BY day
),
months AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month_start FROM daily),
slots AS (
    SELECT month_start,
           CAST(unnest(generate_series(month_start, least(last_day(month_start), DATE '2023-02-28'),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM months
),
totals AS (
    SELECT 'site_hits' AS metric_name, s.month_start, s.day,
           CAST(coalesce(d.value, 0) AS BIGINT) AS value
    FROM slots s LEFT JOIN daily d USING (day)
)
SELECT metric_name, day AS adjusted_date, value FROM totals
