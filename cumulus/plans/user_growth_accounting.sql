-- Classes of users per day, by looking up the days around it.
WITH ev AS (
    SELECT *, CASE WHEN regexp_full_match(event_time,
                        '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS time
    FROM web_events
),
acts AS (
    SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM ev
    WHERE user_id IS NOT NULL AND time >= DATE '2023-01-01' AND time < DATE '2023-03-01'
),
cal AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-02-28', INTERVAL 1 DAY)) AS DATE) AS day
),
state AS (
    SELECT c.day, a.user_id, min(a.day) AS first, bool_or(a.day = c.day) AS today,
           bool_or(a.day = c.day - 1) AS yesterday
    FROM cal c LEFT JOIN acts a ON a.day <= c.day
    GROUP BY ALL
)
SELECT day, count(user_id) FILTER (WHERE first = day) AS new_users,
       count(user_id) FILTER (WHERE today AND yesterday) AS retained_users,
       count(user_id) FILTER (WHERE today AND NOT yesterday AND first < day) AS resurrected_users,
       count(user_id) FILTER (WHERE yesterday AND NOT today) AS churned_users,
       count(user_id) FILTER (WHERE NOT yesterday AND NOT today) AS stale_users
FROM state GROUP BY day
