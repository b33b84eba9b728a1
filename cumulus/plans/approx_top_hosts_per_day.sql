-- Hosts with at least 5% of a day's requests, exact counts.
WITH ev AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(event_time,
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day
    FROM web_events
),
per_host AS (SELECT day, host, count(*) AS n FROM ev WHERE day IS NOT NULL GROUP BY ALL),
per_day AS (SELECT day, sum(n) AS total FROM per_host GROUP BY day)
SELECT p.day, p.host, CAST(p.n AS BIGINT) AS est_hits
FROM per_host p JOIN per_day d USING (day)
WHERE p.n >= 0.05 * d.total
