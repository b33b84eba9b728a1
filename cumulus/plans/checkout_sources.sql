with requests as (
  select *, try_cast(replace(event_time, 'T', ' ') as timestamp) as t,
    case when url like '/%' then regexp_extract(url, '^/([^/?&#]*)', 1) end as page
  from web_events
  where user_id is not null
    and regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
), sites as (
  select user_id, t, regexp_extract(referrer, '^.*?://([^/?#]*)', 1) as site from requests where t is not null
), outside as (
  select * from sites where site != '' and site not in (select host from web_events where host is not null)
), checkouts as (
  select distinct user_id, t from requests where page = 'checkout' and t is not null
), credited as (
  select c.user_id, c.t, coalesce(first(o.site order by o.t desc, o.site), '(direct)') as source
  from checkouts c left join outside o on o.user_id = c.user_id and o.t <= c.t and c.t - o.t <= interval 30 day
  group by all
)
select cast(t as date) as day, source, count(*) as checkouts, count(distinct user_id) as users from credited group by all
