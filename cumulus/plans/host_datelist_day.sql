-- Snapshot 2023-01-31 of each host's active days.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
acts AS (
    SELECT DISTINCT host, day FROM ev WHERE host IS NOT NULL AND day IS NOT NULL
)
SELECT host, list(day ORDER BY day DESC) AS host_activity_datelist, DATE '2023-01-31' AS date
FROM acts
WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
GROUP BY ALL
