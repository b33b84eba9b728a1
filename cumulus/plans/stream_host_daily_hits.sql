-- Final streamed host hits: deduplicated signed-in requests per day.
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
)
SELECT host, day, CAST(value AS BIGINT) AS hits FROM hits
