"""The home-win model is no worse than the training base rate on later seasons."""

import math

from pyspark.sql import functions as F

from cumulus.plans import home_win
from cumulus.sources.readers import read_source


def test_model_beats_or_matches_base_rate(spark, sf001):
    games = read_source(spark, sf001, "games")
    scored = home_win.home_win_model(spark, sf001).join(games, "game_id").collect()
    rate = games.where("season BETWEEN 2003 AND 2019 AND home_team_wins IS NOT NULL").agg(
        F.avg("home_team_wins")).first()[0]
    assert scored and all(0.01 <= r.home_win_probability <= 0.99 for r in scored)
    assert all(2020 <= r.season <= 2022 and r.home_team_wins is not None for r in scored)

    def loss(p, y):
        return -math.log(p) if y == 1 else -math.log(1 - p)

    model_loss = sum(loss(r.home_win_probability, r.home_team_wins) for r in scored) / len(scored)
    base_loss = sum(loss(rate, r.home_team_wins) for r in scored) / len(scored)
    acc = sum((r.home_win_probability >= 0.5) == (r.home_team_wins == 1) for r in scored)
    base_acc = sum((rate >= 0.5) == (r.home_team_wins == 1) for r in scored)
    assert model_loss <= base_loss + 0.005
    assert acc / len(scored) >= base_acc / len(scored) - 0.01
