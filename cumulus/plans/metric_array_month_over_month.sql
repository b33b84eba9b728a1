-- Hits of each host per month beside those of the month before.
WITH ev AS (
    SELECT *, CASE WHEN regexp_full_match(event_time,
                        '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS time
    FROM web_events
),
requests AS (
    SELECT min(host) AS host, CAST(date_trunc('month', time) AS DATE) AS month_start
    FROM ev WHERE user_id IS NOT NULL AND time >= DATE '2023-01-01' AND time < DATE '2023-03-01'
    GROUP BY user_id, device_id, event_time, time
),
hits AS (SELECT host, month_start, count(*) AS hits FROM requests GROUP BY ALL),
months AS (SELECT DISTINCT month_start FROM hits),
pairs AS (
    SELECT h.host, m.month_start, m.month_start - INTERVAL 1 MONTH IN (SELECT month_start FROM months) AS known,
           coalesce(sum(h.hits) FILTER (WHERE h.month_start = m.month_start), 0) AS hits,
           coalesce(sum(h.hits) FILTER (WHERE h.month_start < m.month_start), 0) AS before
    FROM months m JOIN hits h ON h.month_start IN (m.month_start, m.month_start - INTERVAL 1 MONTH)
    GROUP BY ALL
)
SELECT host, month_start, hits, CASE WHEN known THEN before END AS previous_hits,
       CASE WHEN known THEN hits - before END AS change,
       CASE WHEN known AND before > 0 THEN (hits - before) / before END AS change_ratio
FROM pairs
