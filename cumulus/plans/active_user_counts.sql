-- DAU, WAU and MAU per day by a range join onto a calendar.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
acts AS (
    SELECT DISTINCT user_id, day FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'
),
cal AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-02-28', INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT c.day,
       count(DISTINCT CASE WHEN a.day = c.day THEN a.user_id END) AS dau,
       count(DISTINCT CASE WHEN a.day >= c.day - 6 THEN a.user_id END) AS wau,
       count(DISTINCT a.user_id) AS mau
FROM cal c LEFT JOIN acts a ON a.day BETWEEN c.day - 30 AND c.day
GROUP BY c.day
