"""Film-credit models: yearly cumulative actor snapshots and type-2 history.

A snapshot row holds, for one actor and year, every credit so far, the
quality class of the latest rated year and whether the actor had a credit
that year.  ``actors_year_step`` adds one year to the stored table,
``actors_backfill`` writes every year in one job, and the history jobs
collapse the snapshots into runs of equal (quality_class, is_active).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.operators.dimensions import (
    QUALITY_RANK,
    backfill_dimension,
    classify_bands,
    cumulate_dimension,
    period_rollup,
    scd2_extend,
    scd2_history,
)
from cumulus.plans.warehouse import Warehouse, years_present
from cumulus.session import new_run_dir
from cumulus.sources.readers import read_source
from cumulus.sources.schemas import ACTORS
from cumulus.tables import PartitionedTable, VersionedTable

LAST_YEAR = 2021
SCD_CUTOFF = 2020
DEFAULT_YEAR = 2000
FILM_FIELDS = ["film", "votes", "rating", "filmid"]
TRACKED = ["quality_class", "is_active"]


def credits(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "actor_films")


def snapshots(facts: DataFrame, through: int = LAST_YEAR, since: int | None = None) -> DataFrame:
    """Every yearly snapshot through ``through``, built in one job."""
    return backfill_dimension(
        facts, "actorid", "year", FILM_FIELDS, "rating", "actor", through, since=since
    )


def year_step(previous: DataFrame | None, facts: DataFrame, year: int) -> DataFrame:
    """Snapshot ``year`` from snapshot ``year - 1`` and that year's credits."""
    rollup = period_rollup(
        facts.where(F.col("year") == F.lit(year)), "actorid", "year", FILM_FIELDS, "rating", "actor"
    )
    return cumulate_dimension(previous, rollup, "actorid", year)


# -- stored-table jobs --------------------------------------------------------
def backfill_job(table: PartitionedTable, facts: DataFrame, through: int) -> None:
    """Write yearly partitions through ``through`` from the first year that is missing."""
    done = set(years_present(table))
    start = facts.agg(F.min("year")).first()[0]
    if start is None:
        return
    while start in done:
        start += 1
    if start <= through:
        table.write(snapshots(facts, through, since=start))


def step_job(table: PartitionedTable, facts: DataFrame, year: int,
             start_empty: bool = False) -> DataFrame:
    """Write partition ``year`` from stored partition ``year - 1``.

    Without a stored previous year this fails unless ``start_empty`` is set.
    """
    if table.has_partition(current_year=year - 1):
        previous = table.read_partition(current_year=year - 1)
    elif start_empty:
        previous = None
    else:
        raise FileNotFoundError(f"snapshot {year - 1} missing in {table.path}")
    table.write(year_step(previous, facts, year), periods=[{"current_year": year}])
    return table.read_partition(current_year=year)


def history_job(history: VersionedTable, snaps: DataFrame, through: int) -> DataFrame:
    """Rebuild the type-2 history through ``through`` and replace it whole."""
    history.replace(scd2_history(snaps, "actorid", "current_year", TRACKED, through))
    return history.read()


def history_extend_job(history: VersionedTable, table: PartitionedTable, year: int) -> DataFrame:
    """Extend the stored history by stored snapshot ``year``; replace it atomically.

    The history must end with the year before.  One that already ends with
    ``year`` is first taken back by that year, so a rerun gives the same rows.
    """
    snap = table.read_partition(current_year=year)
    old = history.read()
    last = old.agg(F.max("end_year")).first()[0]
    if last == year:
        old = old.where(F.col("start_year") < year).withColumn("end_year", F.least("end_year", F.lit(year - 1)))
    elif last is not None and last != year - 1:
        raise ValueError(f"the stored history ends with {last}, not {year - 1}")
    history.replace(scd2_extend(old, snap, "actorid", year, TRACKED))
    return history.read()


def _warehouse(spark: SparkSession, name: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_dir(spark, name))


def _ensure_year(wh: Warehouse, facts: DataFrame, year: int) -> None:
    """Make sure stored snapshots exist through ``year`` (built by the backfill)."""
    backfill_job(wh.actors, facts, year)


# -- queries --------------------------------------------------------------------
def actors_year_step(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                     warehouse: str | None = None) -> DataFrame:
    """Store and return the snapshot of ``year`` built from the stored year before."""
    wh = _warehouse(spark, "actors_year_step", warehouse)
    facts = credits(spark, folder)
    first = facts.agg(F.min("year")).first()[0]
    start_empty = first is None or year <= first
    if not start_empty:
        _ensure_year(wh, facts, year - 1)
    return step_job(wh.actors, facts, year, start_empty=start_empty)


def actors_backfill(spark: SparkSession, folder: str, through: int = LAST_YEAR,
                    warehouse: str | None = None) -> DataFrame:
    """Store every yearly snapshot through ``through`` and return them."""
    wh = _warehouse(spark, "actors_backfill", warehouse)
    backfill_job(wh.actors, credits(spark, folder), through)
    return wh.actors.read().where(F.col("current_year") <= F.lit(through))


def actors_history_scd(spark: SparkSession, folder: str, through: int = SCD_CUTOFF,
                       warehouse: str | None = None) -> DataFrame:
    """Store and return the type-2 history of the snapshots through ``through``."""
    wh = _warehouse(spark, "actors_history_scd", warehouse)
    return history_job(wh.actors_history_scd, snapshots(credits(spark, folder), through), through)


def actors_scd_incremental(spark: SparkSession, folder: str, year: int = LAST_YEAR,
                           warehouse: str | None = None) -> DataFrame:
    """Extend the stored history through ``year - 1`` with stored snapshot ``year``."""
    wh = _warehouse(spark, "actors_scd_incremental", warehouse)
    facts = credits(spark, folder)
    if not wh.actors_history_scd.exists():
        history_job(wh.actors_history_scd, snapshots(facts, year - 1), year - 1)
    _ensure_year(wh, facts, year)
    return history_extend_job(wh.actors_history_scd, wh.actors, year)


def actors_snapshot_at_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                            warehouse: str | None = None) -> DataFrame:
    """Read one year's partition of the stored snapshot table."""
    wh = _warehouse(spark, "actors_snapshot_at_year", warehouse)
    _ensure_year(wh, credits(spark, folder), LAST_YEAR)
    if not wh.actors.has_partition(current_year=year):
        return spark.createDataFrame([], ACTORS)
    return wh.actors.read_partition(current_year=year)


def actor_history(spark: SparkSession, folder: str, actorid: str | None = None,
                  warehouse: str | None = None) -> DataFrame:
    """Every stored yearly snapshot of one actor id (default: the smallest id)."""
    wh = _warehouse(spark, "actor_history", warehouse)
    facts = credits(spark, folder)
    if actorid is None:
        actorid = facts.agg(F.min("actorid")).first()[0]
    _ensure_year(wh, facts, LAST_YEAR)
    return wh.actors.read().where(F.col("actorid") == F.lit(actorid))


def actors_latest_year(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Newest year in the stored snapshots, built through the newest credit year."""
    wh = _warehouse(spark, "actors_latest_year", warehouse)
    facts = credits(spark, folder)
    newest = facts.agg(F.max("year")).first()[0]
    if newest is not None:
        _ensure_year(wh, facts, newest)
    return wh.actors.read().agg(F.max("current_year").cast("int").alias("latest_year"))


def actor_quality_transitions(spark: SparkSession, folder: str,
                              through: int = LAST_YEAR) -> DataFrame:
    """Actors per (year, class the year before, class that year)."""
    snaps = snapshots(credits(spark, folder), through).select(
        "actorid", "current_year", "quality_class"
    )
    w = Window.partitionBy("actorid").orderBy("current_year")
    pairs = snaps.select(
        F.col("current_year").alias("year"),
        F.lag("quality_class").over(w).alias("from_class"),
        F.col("quality_class").alias("to_class"),
        F.lag("current_year").over(w).alias("_prev_year"),
    ).where(F.col("_prev_year") == F.col("year") - 1)
    return pairs.groupBy("year", "from_class", "to_class").agg(
        F.count(F.lit(1)).alias("actors")
    )


def actor_career_summary(spark: SparkSession, folder: str, through: int = LAST_YEAR) -> DataFrame:
    """Per actor id: career span, films, mean rating and best quality class.

    The classes an actor's snapshots take are exactly the classes of its
    yearly mean ratings, so the best class comes from the yearly rollup
    without building the snapshots.
    """
    facts = credits(spark, folder)
    ranks = F.create_map(*[x for k, v in QUALITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    yearly = facts.where(F.col("year") <= F.lit(through)).groupBy("actorid", "year").agg(
        F.avg("rating").alias("_mean")
    )
    best = yearly.select("actorid", classify_bands(F.col("_mean")).alias("_cls")).groupBy(
        "actorid"
    ).agg(F.max_by("_cls", F.when(F.col("_cls").isNotNull(), ranks[F.col("_cls")])).alias("best_class"))
    films = facts.groupBy("actorid", "filmid").agg(F.max("rating").alias("_r"))
    per_film = films.groupBy("actorid").agg(
        F.count(F.lit(1)).alias("films"), F.avg("_r").alias("mean_rating")
    )
    span = facts.groupBy("actorid").agg(
        F.max(F.struct("year", "actor"))["actor"].alias("actor"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("active_years"),
    )
    return span.join(per_film, "actorid").join(best, "actorid", "left").select(
        "actorid", "actor",
        F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        F.col("active_years").cast("bigint"), F.col("films").cast("bigint"),
        F.col("mean_rating").cast("double"), "best_class",
    )


def film_credit_standing(spark: SparkSession, folder: str, through: int = SCD_CUTOFF,
                         warehouse: str | None = None) -> DataFrame:
    """Each film credit with the actor's class and activity in the year before its release.

    Read from the stored type-2 history; NULL where no run covers that year,
    as for an actor's first film.
    """
    history = actors_history_scd(spark, folder, through, warehouse).select(
        F.col("actorid").alias("_actor"), "start_year", "end_year",
        F.col("quality_class").alias("prior_quality_class"), F.col("is_active").alias("prior_is_active"))
    films = credits(spark, folder).groupBy("actorid", "filmid").agg(
        F.min("film").alias("film"), F.min("year").alias("year"))
    covers = (F.col("year") - 1).between(F.col("start_year"), F.col("end_year"))
    return films.join(history, (F.col("actorid") == F.col("_actor")) & covers, "left").select(
        "actorid", "filmid", "film", "year", "prior_quality_class", "prior_is_active")
