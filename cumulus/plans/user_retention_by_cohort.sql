-- Cohort sizes and active users per later day, zeros included.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
acts AS (
    SELECT DISTINCT user_id, day FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'
),
cohort AS (SELECT user_id, min(day) AS cohort_day FROM acts GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM cohort GROUP BY cohort_day),
grid AS (
    SELECT cohort_day, cohort_users, unnest(range(0, (DATE '2023-02-28' - cohort_day) + 1)) AS day_offset
    FROM sizes
),
active AS (
    SELECT c.cohort_day, a.day - c.cohort_day AS day_offset, count(*) AS active_users
    FROM acts a JOIN cohort c USING (user_id)
    GROUP BY ALL
)
SELECT g.cohort_day, CAST(g.day_offset AS INTEGER) AS day_offset, g.cohort_users,
       coalesce(a.active_users, 0) AS active_users
FROM grid g LEFT JOIN active a USING (cohort_day, day_offset)
