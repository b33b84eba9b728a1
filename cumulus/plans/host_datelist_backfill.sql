-- Every daily host snapshot through 2023-02-28.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
acts AS (
    SELECT DISTINCT host, day FROM ev WHERE host IS NOT NULL AND day IS NOT NULL
),
firsts AS (
    SELECT host, min(day) AS first_day FROM acts WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-02-28' GROUP BY ALL
),
snaps AS (
    SELECT host, CAST(unnest(generate_series(first_day, DATE '2023-02-28', INTERVAL 1 DAY)) AS DATE) AS date
    FROM firsts
)
SELECT s.host, list(a.day ORDER BY a.day DESC) AS host_activity_datelist, s.date
FROM snaps s JOIN acts a ON a.host = s.host AND a.day BETWEEN DATE '2023-01-01' AND s.date
GROUP BY ALL
