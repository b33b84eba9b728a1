"""The league's fact table and property graph, rebuilt and published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.facts import GRAIN, build_game_fact
from cumulus.plans import league_graph as G
from cumulus.plans.warehouse import Warehouse
from cumulus.session import new_run_dir
from cumulus.sources.readers import read_source


def league_tables(games: DataFrame, details: DataFrame, teams: DataFrame) -> dict[str, DataFrame]:
    """All tables of the league: facts, vertices, edges, and lines without a game."""
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    return {
        "fct_game_details": build_game_fact(details, games),
        "vertices": union([G.game_vertex_rows(games), G.player_vertex_rows(details), G.team_vertex_rows(teams)]),
        "edges": union([G.plays_in_rows(details), G.plays_on_rows(details),
                        G.pair_edge_rows(details, True), G.pair_edge_rows(details, False)]),
        "orphan_game_details": details.join(games.select("game_id"), "game_id", "left_anti"),
    }


def league_report(wh: Warehouse) -> DataFrame:
    """``(table_name, part, rows)`` of the release in force."""
    league = wh.league

    def counted(table: str, rows: DataFrame, part: str) -> DataFrame:
        return rows.groupBy(F.col(part).cast("string").alias("part")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "part", "rows")

    orphans = league.read("orphan_game_details").select(*GRAIN).distinct().withColumn("part", F.lit("orphan_game_details"))
    return reduce(DataFrame.unionByName, [
        counted("fct_game_details", league.read("fct_game_details"), "dim_season"),
        counted("vertices", league.read("vertices"), "type"),
        counted("edges", league.read("edges").where(F.col("edge_type").isin("plays_in", "plays_on")), "edge_type"),
        counted("quarantine", orphans, "part"),
    ])


def league_run(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild every league table from games, box scores and teams, and report what is stored.

    Readers keep the former release until all tables are written and their keys
    checked, so a stop at any point leaves one consistent state, and a rerun
    replaces it.
    """
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "league_run"))
    wh.league.replace(league_tables(*[read_source(spark, folder, t) for t in ("games", "game_details", "teams")]))
    return league_report(wh)
