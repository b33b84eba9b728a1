"""Intermediate results kept in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cumulus.session import new_run_dir

CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it read back.

    This cuts the lineage, so a lost executor costs tasks of one step and not
    the whole chain, and it lets the shuffle files of the step go as soon as
    its rows are written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
