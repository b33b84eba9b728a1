-- User-days whose array slot differs from a direct count.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
hits AS (
    SELECT user_id, day, count(*) AS value
    FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
arrays AS (
    SELECT user_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
           list(value ORDER BY day) AS vals, list(day ORDER BY day) AS days
    FROM hits WHERE day <= DATE '2023-02-28'
    GROUP BY ALL
),
slots AS (
    SELECT user_id, unnest(days) AS day, unnest(vals) AS array_value FROM arrays
)
SELECT h.user_id, h.day, CAST(coalesce(s.array_value, 0) AS BIGINT) AS array_value,
       CAST(h.value AS BIGINT) AS direct_value
FROM hits h LEFT JOIN slots s USING (user_id, day)
WHERE h.day BETWEEN DATE '2023-01-01' AND DATE '2023-02-28' AND coalesce(s.array_value, 0) <> h.value
