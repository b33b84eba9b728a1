with days as (
  select distinct host, user_id, cast(try_cast(replace(event_time, 'T', ' ') as timestamp) as date) as day
  from web_events
  where user_id is not null
    and regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
), ranges as (
  select cast(d as date) as first_day, cast(d + to_days(n - 1) as date) as last_day
  from range(timestamp '2023-01-01', timestamp '2023-03-01', interval 1 day) t(d), (values (7), (28)) v(n)
  where d + to_days(n - 1) < timestamp '2023-03-01'
)
select host, first_day, last_day, count(distinct user_id) as visitors
from days join ranges on day between first_day and last_day group by all
