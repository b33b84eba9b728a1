"""The teammate graph: how tightly players are linked, and how far apart they are.

Two players are linked when both have a line for the same team in the same
game, whether they played or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.graph import shortest_chains, triangle_counts
from cumulus.sources.readers import read_source


def teammate_links(details: DataFrame) -> DataFrame:
    """Each pair of teammates once, as ``(player_id, teammate_id)``, the smaller id first.

    Players who share many games are reduced to one squad per set of players
    before pairs are made, as squads hardly change from game to game.
    """
    squads = (
        details.groupBy("game_id", "team_id").agg(F.sort_array(F.collect_set("player_id")).alias("squad"))
        .select("squad").distinct()
    )
    places = squads.select("squad", F.posexplode("squad").alias("place", "player_id"))
    later = F.slice("squad", F.col("place") + 2, F.size("squad"))
    return places.select("player_id", F.explode(later).alias("teammate_id")).distinct()


def teammate_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Teammates of every player, the pairs of them that are linked too, and their share of all pairs.

    The share is null for players with fewer than two teammates; players
    without any appear with zeros.
    """
    details = read_source(spark, folder, "game_details").select("game_id", "team_id", "player_id")
    counts = triangle_counts(teammate_links(details), "player_id", "teammate_id")
    players = details.select("player_id").distinct()
    zero = F.lit(0).cast("bigint")
    n = F.col("teammates")
    return players.join(counts.withColumnRenamed("node", "player_id"), "player_id", "left").select(
        "player_id", F.coalesce("neighbours", zero).alias("teammates"), F.coalesce("triangles", zero).alias("triangles"),
    ).withColumn("clustering", F.when(n > 1, 2.0 * F.col("triangles") / (n * (n - 1))))


def player_separation(spark: SparkSession, folder: str, starts: Sequence[int] | None = None) -> DataFrame:
    """Fewest teammate links from the given players to everyone they reach, with one such chain.

    Starts from the players with the smallest and the largest id by default.
    Given players without a line in any game have no rows.
    """
    details = read_source(spark, folder, "game_details").select("game_id", "team_id", "player_id")
    if starts is None:
        ends = details.agg(F.array(F.min("player_id"), F.max("player_id")).alias("ends"))
        chosen = ends.select(F.explode("ends").alias("player_id"))
    else:
        chosen = details.select("player_id").where(F.col("player_id").isin(list(starts)))
    return shortest_chains(teammate_links(details), chosen, "player_id", "teammate_id").select(
        F.col("start").alias("start_id"), F.col("node").alias("player_id"), "distance", "chain")
