-- One team vertex per team id, from one listing.
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city,
                        'arena', arena, 'year_founded', yearfounded) AS VARCHAR) AS properties
FROM teams
QUALIFY row_number() OVER (PARTITION BY team_id
                           ORDER BY abbreviation ASC NULLS LAST, nickname ASC NULLS LAST,
                                    city ASC NULLS LAST, arena ASC NULLS LAST,
                                    yearfounded ASC NULLS LAST) = 1
