-- Distinct signed-in users and requests per host and clock hour.
WITH ts AS (
    SELECT host, user_id,
           CASE WHEN regexp_full_match(event_time,
                     '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS t
    FROM web_events
)
SELECT host, date_trunc('hour', t) AS hour_start, count(DISTINCT user_id) AS users,
       count(*) AS hits
FROM ts
WHERE user_id IS NOT NULL AND t IS NOT NULL
GROUP BY ALL
