-- Requests with a readable local time, typed, with their date.
WITH t AS (
    SELECT url, referrer, user_id, device_id, host,
           CASE WHEN regexp_full_match(event_time,
                     '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS event_time
    FROM web_events
)
SELECT *, CAST(event_time AS DATE) AS event_date FROM t WHERE event_time IS NOT NULL
