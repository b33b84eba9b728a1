with lines as (select distinct game_id, team_id, player_id from game_details)
select 'fct_game_details' as table_name, cast(g.season as varchar) as part, count(*) as rows
from lines join games g using (game_id) group by all
union all select 'vertices', 'game', count(*) from games having count(*) > 0
union all select 'vertices', 'player', count(distinct player_id) from game_details having count(*) > 0
union all select 'vertices', 'team', count(distinct team_id) from teams having count(*) > 0
union all select 'edges', 'plays_in', count(*) from (select distinct player_id, game_id from game_details) having count(*) > 0
union all select 'edges', 'plays_on', count(*) from (select distinct player_id, team_id from game_details) having count(*) > 0
union all select 'quarantine', 'orphan_game_details', count(*) from lines
where game_id not in (select game_id from games) having count(*) > 0
