-- Distinct signed-in visitors and deduplicated hits per host and day.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
uniq AS (
    SELECT DISTINCT host, day, user_id, device_id, event_time
    FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT host, day, count(DISTINCT user_id) AS visitors, count(*) AS hits
FROM uniq
GROUP BY ALL
