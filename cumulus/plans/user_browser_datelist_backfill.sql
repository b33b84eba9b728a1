-- Every daily user-and-browser snapshot through 2023-02-28.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
acts AS (
    SELECT DISTINCT e.user_id, d.browser_type, e.day
    FROM ev e JOIN devices d ON e.device_id = d.device_id
    WHERE e.user_id IS NOT NULL AND e.day IS NOT NULL AND d.browser_type IS NOT NULL
),
firsts AS (
    SELECT user_id, browser_type, min(day) AS first_day FROM acts WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-02-28' GROUP BY ALL
),
snaps AS (
    SELECT user_id, browser_type, CAST(unnest(generate_series(first_day, DATE '2023-02-28', INTERVAL 1 DAY)) AS DATE) AS date
    FROM firsts
)
SELECT s.user_id, s.browser_type, list(a.day ORDER BY a.day DESC) AS device_activity_datelist, s.date
FROM snaps s JOIN acts a ON a.user_id = s.user_id AND a.browser_type = s.browser_type AND a.day BETWEEN DATE '2023-01-01' AND s.date
GROUP BY ALL
