-- Visits of each user, split at pauses of more than 30 minutes.
WITH ev AS (
    SELECT *, CASE WHEN regexp_full_match(event_time,
                        '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS time
    FROM web_events
),
flagged AS (
    SELECT user_id, device_id, host, time,
           CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS begins
    FROM ev WHERE user_id IS NOT NULL AND time IS NOT NULL
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY time) AS session FROM flagged
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(DISTINCT (coalesce(CAST(device_id AS VARCHAR), ''), time)) AS requests,
       count(DISTINCT host) AS hosts
FROM numbered GROUP BY user_id, session
