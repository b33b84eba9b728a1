-- Each user's 31 days to 2023-01-31 as bits 31..1, newest first.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
acts AS (
    SELECT DISTINCT user_id, day FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL
),
masks AS (
    SELECT user_id,
           CAST(sum(CASE WHEN DATE '2023-01-31' - day BETWEEN 0 AND 30
                         THEN CAST(1 AS BIGINT) << (31 - (DATE '2023-01-31' - day)) ELSE 0 END) AS BIGINT)
               AS datelist_int
    FROM acts
    WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
    GROUP BY ALL
)
SELECT user_id, datelist_int, lpad(bin(datelist_int), 32, '0') AS datelist_bits,
       datelist_int > 0 AS dim_monthly_active, DATE '2023-01-31' AS date
FROM masks
