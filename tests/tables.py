"""Writing small source tables for tests."""

from __future__ import annotations

from cumulus.sources.schemas import SOURCES


def write_tables(spark, folder, **rows_by_table):
    """Write each given table (and empty ones for the rest) as ``<name>.parquet``."""
    for name, schema in SOURCES.items():
        rows = rows_by_table.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
