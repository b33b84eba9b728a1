"""Home-win probability from each team's record before the game.

Features come only from games dated strictly before the game being scored:
the season-to-date win rate of both teams (overall and at home or away),
their games played, and last season's final win rate.  A logistic regression
is fitted on earlier seasons and scores later ones; its L2 strength is chosen
on the last training seasons, so where records carry no signal it falls back
to the home-win rate itself.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.sources.readers import read_source

TRAIN_SEASONS = (2003, 2019)
SCORE_SEASONS = (2020, 2022)


def _smoothed(wins, games):
    return (wins + F.lit(1.0)) / (games + F.lit(2.0))


def team_form(games: DataFrame) -> DataFrame:
    """Per (game, team): the team's record before the game's date.

    Windows run per (team, season), so each holds one team's season; a range
    frame ending one day before excludes games on the same date.
    """
    decided = F.col("home_team_wins").isNotNull()
    sides = games.select(
        "game_id", "season", F.unix_date("game_date_est").alias("d"),
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("home"),
                     F.when(decided, (F.col("home_team_wins") == 1).cast("int")).alias("win")),
            F.struct(F.col("visitor_team_id").alias("team_id"), F.lit(False).alias("home"),
                     F.when(decided, (F.col("home_team_wins") == 0).cast("int")).alias("win")),
        )).alias("s"),
    ).select("game_id", "season", "d", "s.*")
    before = Window.partitionBy("team_id", "season").orderBy("d").rangeBetween(
        Window.unboundedPreceding, -1)
    side_before = Window.partitionBy("team_id", "season", "home").orderBy("d").rangeBetween(
        Window.unboundedPreceding, -1)
    form = sides.select(
        "game_id", "season", "team_id", "home",
        F.coalesce(F.sum("win").over(before), F.lit(0)).alias("wins"),
        F.count("win").over(before).alias("games"),
        F.coalesce(F.sum("win").over(side_before), F.lit(0)).alias("side_wins"),
        F.count("win").over(side_before).alias("side_games"),
    )
    seasons = sides.groupBy("team_id", "season").agg(
        F.sum("win").alias("_w"), F.count("win").alias("_g")
    ).select("team_id", (F.col("season") + 1).alias("season"),
             _smoothed(F.col("_w"), F.col("_g")).alias("last_season_rate"))
    return form.join(seasons, ["team_id", "season"], "left").select(
        "game_id", "home",
        _smoothed(F.col("wins"), F.col("games")).alias("rate"),
        _smoothed(F.col("side_wins"), F.col("side_games")).alias("side_rate"),
        F.col("games").cast("double").alias("games"),
        F.coalesce("last_season_rate", F.lit(0.5)).alias("last_season_rate"),
    )


def game_features(games: DataFrame) -> DataFrame:
    form = team_form(games)
    h = form.where("home").drop("home")
    v = form.where(~F.col("home")).drop("home")
    h = h.select("game_id", *[F.col(c).alias(f"h_{c}") for c in h.columns if c != "game_id"])
    v = v.select("game_id", *[F.col(c).alias(f"v_{c}") for c in v.columns if c != "game_id"])
    f = games.select("game_id", "season", "home_team_wins").join(h, "game_id").join(v, "game_id")
    return f.select(
        "game_id", "season", F.col("home_team_wins").cast("double").alias("label"),
        (F.col("h_rate") - F.col("v_rate")).alias("rate_diff"),
        (F.col("h_side_rate") - F.col("v_side_rate")).alias("side_rate_diff"),
        (F.col("h_last_season_rate") - F.col("v_last_season_rate")).alias("last_season_diff"),
        F.least(F.col("h_games"), F.col("v_games")).alias("min_games"),
    )


FEATURES = ["rate_diff", "side_rate_diff", "last_season_diff", "min_games"]


# L2 strengths tried, strongest first; the first is in effect the home-win rate alone.
REG_GRID = [1e4, 1.0, 0.3, 0.1, 0.03]
# A weaker fit must beat the stronger one on held-out seasons by this much log loss.
MIN_GAIN = 0.002
VALIDATION_SEASONS = 3


def _pipeline(reg: float) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=100),
    ])


def _probability(prob):
    p = vector_to_array(prob)[1]
    return F.least(F.greatest(p, F.lit(0.01)), F.lit(0.99))


def _log_loss(model, data: DataFrame) -> float:
    p = _probability(F.col("probability"))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return model.transform(data).select(loss.alias("l")).agg(F.avg("l")).first()[0]


def choose_regularization(train: DataFrame, last_season: int) -> float:
    """Pick the L2 strength by fitting on earlier seasons and scoring later ones.

    Weaker regularization is taken only when it lowers held-out log loss by
    ``MIN_GAIN``, so without real signal the model stays at the base rate.
    """
    cut = last_season - VALIDATION_SEASONS
    fit_part = train.where(F.col("season") <= cut)
    held_out = train.where(F.col("season") > cut)
    if fit_part.limit(1).count() == 0 or held_out.limit(1).count() == 0:
        return REG_GRID[0]
    best_reg, best_loss = None, None
    for reg in REG_GRID:
        loss = _log_loss(_pipeline(reg).fit(fit_part), held_out)
        if best_loss is None or loss < best_loss - MIN_GAIN:
            best_reg, best_loss = reg, loss
    return best_reg


def home_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on seasons 2003-2019, score labelled games of 2020-2022."""
    feats = game_features(read_source(spark, folder, "games")).where(F.col("label").isNotNull())
    train = feats.where(F.col("season").between(*TRAIN_SEASONS)).cache()
    score = feats.where(F.col("season").between(*SCORE_SEASONS))
    if train.isEmpty():
        # Without a game to learn from, either side is as likely to win.
        return score.select("game_id", F.lit(0.5).alias("home_win_probability"))
    model = _pipeline(choose_regularization(train, TRAIN_SEASONS[1])).fit(train)
    return model.transform(score).select(
        "game_id", _probability(F.col("probability")).alias("home_win_probability")
    )
