"""Stored tables on plain Parquet folders.

Two layouts are used:

* **Partitioned tables** (daily snapshots, yearly snapshots, monthly arrays)
  replace whole partitions.  A write goes to a staging folder first, its keys
  are checked there, and only then are the staged partitions published, so a
  failed or rejected write leaves every published partition as it was.  New
  partitions are moved into place, others replaced with Spark's dynamic
  partition overwrite.
* **Versioned tables** (type-2 history, fact table, typed loads) are replaced
  whole.  Each write lands in a new ``version=N`` folder and becomes visible
  when its ``_COMMITTED`` marker is written after the key check; readers take
  the newest committed version, so a failed run leaves the old one in force.

File-system calls go through the Hadoop ``FileSystem`` of the session, so the
same code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class KeyViolation(ValueError):
    """Raised when rows to be written repeat a key or leave part of it null."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()
    )


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def leaf_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Partition folders ``depth`` levels below ``path``, as paths relative to it."""
    found = [""]
    for _ in range(depth):
        found = [f"{f}/{d}" for f in found for d in list_dirs(spark, path + f) if "=" in d]
    return found


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to a place where there is none."""
    fs, source = _fs(spark, path)
    _, goal = _fs(spark, target)
    fs.mkdirs(goal.getParent())
    if fs.exists(goal) or not fs.rename(source, goal):
        raise OSError(f"{path} cannot be moved to {target}")


def assert_keys(df: DataFrame, keys: Sequence[str], what: str = "rows") -> None:
    """Fail when ``keys`` repeat or have a null part in ``df``.

    Runs one aggregation over the key columns only.
    """
    if not keys:
        return
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | any_null)
        .limit(5)
        .collect()
    )
    if bad:
        raise KeyViolation(f"{what}: key {list(keys)} violated, e.g. {bad[:5]}")


def _partition_literal(value) -> str:
    return str(value)


class PartitionedTable:
    """A Parquet table whose partitions are replaced one at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.keys = list(keys)

    # -- reading -------------------------------------------------------------
    def partition_path(self, **values) -> str:
        parts = [f"{c}={_partition_literal(values[c])}" for c in self.partition_by]
        return "/".join([self.path, *parts])

    def has_partition(self, **values) -> bool:
        return path_exists(self.spark, self.partition_path(**values))

    def partition_values(self) -> list[str]:
        """Values of the first partition column that are present."""
        prefix = f"{self.partition_by[0]}="
        return [
            d[len(prefix):] for d in list_dirs(self.spark, self.path)
            if d.startswith(prefix)
        ]

    def read(self) -> DataFrame:
        """The whole table; filters on partition columns prune folders."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self._ordered(self.spark.read.schema(self.schema).parquet(self.path))

    def _ordered(self, df: DataFrame) -> DataFrame:
        return df.select(*[f.name for f in self.schema.fields])

    def read_partition(self, **values) -> DataFrame:
        """One partition, read from its folder without listing the others."""
        if not self.has_partition(**values):
            raise FileNotFoundError(self.partition_path(**values))
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(self.partition_path(**values))
        )
        return self._ordered(df)

    # -- writing -------------------------------------------------------------
    def write(self, df: DataFrame, periods: Iterable[Mapping[str, object]] = (), checked: bool = False) -> None:
        """Replace the partitions present in ``df`` after checking its keys.

        Those of ``periods`` that have no row in ``df`` are replaced as well:
        they are stored without rows, so that they count as written.  ``checked``
        rows go through :meth:`write_checked`; ``periods`` then names only those
        without rows.
        """
        if checked:
            self.write_checked(df)
            for period in periods:
                self.write_empty(**period)
            return
        # Rebalancing on the partition columns gives each partition a few
        # right-sized files instead of one small file per task; adaptive
        # execution splits a partition that is too large for one task.
        df = df.select(*[f.name for f in self.schema.fields]).hint(
            "rebalance", *self.partition_by
        )
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        df.write.mode("overwrite").partitionBy(*self.partition_by).parquet(staging)
        try:
            assert_keys(self.spark.read.schema(self.schema).parquet(staging), self.keys, self.path)
            written = leaf_folders(self.spark, staging, len(self.partition_by))
            new = [f for f in written if not path_exists(self.spark, self.path + f)]
            if len(new) < len(written):
                old = [staging + f for f in written if f not in new]
                self.write_checked(self.spark.read.schema(self.schema).option("basePath", staging).parquet(*old))
            for folder in new:
                move_folder(self.spark, staging + folder, self.path + folder)
            for period in periods:
                if self.partition_path(**period)[len(self.path):] not in written:
                    self.write_empty(**period)
        finally:
            remove_own_folder(self.spark, staging)

    def write_checked(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df``, whose keys are known to hold.

        Rows are stored as they are dealt out, so a task should hold few partitions.
        """
        (
            self._ordered(df).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
            .parquet(self.path)
        )

    def write_empty(self, **values) -> None:
        """Replace one partition by one without rows."""
        fields = [f for f in self.schema.fields if f.name not in self.partition_by]
        self.spark.createDataFrame([], StructType(fields)).write.mode("overwrite").parquet(self.partition_path(**values))


class VersionedTable:
    """A Parquet table replaced whole, one committed version at a time."""

    MARKER = "_COMMITTED"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    def _versions(self) -> list[int]:
        out = []
        for d in list_dirs(self.spark, self.path):
            if d.startswith("version="):
                out.append(int(d.split("=", 1)[1]))
        return sorted(out)

    def current_version(self) -> int | None:
        for v in reversed(self._versions()):
            if path_exists(self.spark, f"{self.path}/version={v:06d}/{self.MARKER}"):
                return v
        return None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        df = self.spark.read.schema(self.schema).parquet(f"{self.path}/version={v:06d}")
        return df.select(*[f.name for f in self.schema.fields])

    def in_force(self) -> PartitionedTable | None:
        """The current version as a table whose partitions are replaced one at a time.

        Changes apply to that version itself, so they suit corrections that
        have to leave no copy of the old rows.
        """
        v = self.current_version()
        if v is None:
            return None
        return PartitionedTable(self.spark, f"{self.path}/version={v:06d}", self.schema, self.partition_by, self.keys)

    def superseded(self) -> list[str]:
        """Folders of all versions but the current one, for whoever clears old data."""
        current = self.current_version()
        return [f"{self.path}/version={v:06d}" for v in self._versions() if v != current]

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the next version; commit it only if keys hold."""
        df = df.select(*[f.name for f in self.schema.fields])
        versions = self._versions()
        v = (versions[-1] + 1) if versions else 1
        target = f"{self.path}/version={v:06d}"
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(target)
        written = self.spark.read.schema(self.schema).parquet(target)
        assert_keys(written, self.keys, self.path)
        touch(self.spark, f"{target}/{self.MARKER}")
        return v


class TableSet:
    """Several tables that are replaced together, one committed release at a time.

    Every release has a folder of its own with all tables.  Readers take the
    newest one whose marker is there, so they see either all new tables or all
    old ones, wherever a run stops.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, path: str, tables: Mapping[str, tuple[StructType, Sequence[str], Sequence[str]]]):
        """``tables``: schema, key and partition columns by name."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = dict(tables)

    def _releases(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.path) if d.startswith("release=")]

    def current(self) -> str | None:
        """Folder of the release in force."""
        done = [r for r in self._releases() if path_exists(self.spark, f"{self.path}/{r}/{self.MARKER}")]
        return f"{self.path}/{done[-1]}" if done else None

    def read(self, name: str) -> DataFrame:
        release = self.current()
        if release is None:
            raise FileNotFoundError(f"no committed release of {self.path}")
        schema = self.tables[name][0]
        return self.spark.read.schema(schema).parquet(f"{release}/{name}").select(*schema.fieldNames())

    def replace(self, rows: Mapping[str, DataFrame]) -> None:
        """Write all tables as the next release; it takes force only if every key holds."""
        if set(rows) != set(self.tables):
            raise ValueError(f"a release needs exactly the tables {sorted(self.tables)}")
        number = max([int(r.split("=")[1]) for r in self._releases()], default=0) + 1
        release = f"{self.path}/release={number:06d}"
        for name, df in rows.items():
            schema, keys, partition_by = self.tables[name]
            df = df.select(*schema.fieldNames())
            if partition_by:
                df = df.hint("rebalance", *partition_by)
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{release}/{name}")
            assert_keys(self.spark.read.schema(schema).parquet(f"{release}/{name}"), keys, f"{release}/{name}")
        touch(self.spark, f"{release}/{self.MARKER}")


class AppendTable:
    """A Parquet table that only grows (vertices, edges, quarantine)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("append").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)
