-- Every box score line with its first failing consistency rule.
SELECT *, CASE WHEN fgm < 0 OR fga < 0 OR fg3m < 0 OR fg3a < 0 OR ftm < 0 OR fta < 0
                 OR oreb < 0 OR dreb < 0 OR reb < 0 OR ast < 0 OR stl < 0 OR blk < 0
                 OR "TO" < 0 OR pf < 0 OR pts < 0 THEN 'negative'
            WHEN fgm > fga THEN 'fgm_gt_fga'
            WHEN fg3m > fg3a THEN 'fg3m_gt_fg3a'
            WHEN ftm > fta THEN 'ftm_gt_fta'
            WHEN fg3m > fgm THEN 'fg3m_gt_fgm'
            WHEN reb <> oreb + dreb THEN 'reb_sum'
            WHEN pts <> 2 * fgm + fg3m + ftm THEN 'pts_sum' END AS issue
FROM game_details
