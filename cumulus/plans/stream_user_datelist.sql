-- Final state of the streamed user date lists: the 2023-02-28 snapshot.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
acts AS (
    SELECT DISTINCT user_id, day FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT user_id, list(day ORDER BY day DESC) AS dates_active, DATE '2023-02-28' AS date
FROM acts
WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'
GROUP BY ALL
