-- Snapshot 2023-01-31 of each user and browser's active days.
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
)
SELECT user_id, browser_type, list(day ORDER BY day DESC) AS device_activity_datelist, DATE '2023-01-31' AS date
FROM acts
WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
GROUP BY ALL
