with requests as (
  select *, try_cast(replace(event_time, 'T', ' ') as timestamp) as t,
    case when url like '/%' then regexp_extract(url, '^/([^/?&#]*)', 1) end as page
  from web_events
  where user_id is not null
    and regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
), one as (
  select distinct user_id, t from requests where page = 'pricing' and t is not null
), two as (
  select distinct r.user_id, r.t from requests r join one on r.user_id = one.user_id
    and r.t > one.t and r.t - one.t <= interval 7 day where r.page = 'signup'
), three as (
  select distinct r.user_id, r.t from requests r join two on r.user_id = two.user_id
    and r.t > two.t and r.t - two.t <= interval 7 day where r.page = 'checkout'
)
select user_id, step, min(t) as reached_at
from (select *, 1 as step from one union all select *, 2 from two union all select *, 3 from three) group by all
