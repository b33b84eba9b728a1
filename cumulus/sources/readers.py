"""Reading the raw tables with their declared schemas.

A folder holds one ``<name>.parquet`` per table.  Reading with the declared
schema (instead of inferring it) fixes the types every job relies on, for
example ids as ``decimal(38,0)``, never narrowed to 64 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.sources.schemas import SOURCES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(table_path(folder, name))


def stream_source(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read raw table ``name`` as a file stream, files taken in arrival order.

    The table may be one file, several files such as ``<name>-0002.parquet``,
    or a folder ``<name>.parquet`` of part files; new files become new
    micro-batches.
    """
    reader = spark.readStream.schema(SOURCES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
