"""Versioned table folders: how a load job replaces a Parquet table it also reads.

A table named ``name`` below a root folder is stored as ``{root}/{name}/v{N}`` folders.  A
version counts once its writer has finished (Spark leaves a ``_SUCCESS`` marker), and readers
take the highest finished version.  A load computes the next state from the current one and
writes it as a new version, so it never overwrites files it is still reading, and a job lost
halfway leaves the previous version in place.

A table kept in hash buckets (:mod:`starlathe.sources.buckets`) has a folder for each bucket in its
versions, and a version only holds the buckets that changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.session import work_dir

BUCKET = "bucket"


class Tally:
    """Counts taken while rows are written, so that nothing is read again to report them.

    ``rows`` is always counted; further aggregates are given by name."""

    def __init__(self, **more: Column):
        self._seen = Observation()
        self._counts = {"rows": F.count(F.lit(1)), **more}

    def over(self, df: DataFrame) -> DataFrame:
        return df.observe(self._seen, *(count.alias(name) for name, count in self._counts.items()))

    def __getitem__(self, name: str) -> int:
        return self._seen.get[name]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, table_dir: str, finished: bool = True) -> list[int]:
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and (not finished or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            found.append(int(name[1:]))
    return sorted(found)


def bucket_copies(spark: SparkSession, root: str, name: str, finished: bool = True) -> dict[int, list[str]]:
    """The folders that hold or held each bucket of table ``name``, newest first."""
    copies = defaultdict(list)
    for version in reversed(_versions(spark, f"{root}/{name}", finished)):
        fs, folder = _fs(spark, f"{root}/{name}/v{version}")
        for status in fs.listStatus(folder):
            column, _, number = status.getPath().getName().partition("=")
            if column == BUCKET and number.isdigit():
                copies[int(number)].append(f"{root}/{name}/v{version}/{BUCKET}={number}")
    return dict(copies)


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest finished version of table ``name``, or None if there is none."""
    versions = _versions(spark, f"{root}/{name}")
    return f"{root}/{name}/v{versions[-1]}" if versions else None


def read_current(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest finished version of table ``name``, or None if the table does not exist yet."""
    folder = current_version(spark, root, name)
    if folder is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    buckets = bucket_copies(spark, root, name)
    return reader.parquet(*(newest for newest, *_ in buckets.values())) if buckets else reader.parquet(folder)


def read_or_empty(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_current`, but an absent table reads as an empty one with ``schema``
    (the table is created on its first write)."""
    current = read_current(spark, root, name, schema)
    return current if current is not None else spark.createDataFrame([], schema)


def next_version(spark: SparkSession, root: str, name: str) -> str:
    """The folder for the next version of table ``name``; a lost write keeps its number."""
    versions = _versions(spark, f"{root}/{name}", finished=False)
    return f"{root}/{name}/v{(versions[-1] + 1) if versions else 0}"


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    tally: Tally | None = None,
) -> str:
    """Write ``df`` as the next version of table ``name`` and return its folder.

    With ``cluster_by`` rows are range-partitioned on those columns and sorted within each file
    by (cluster_by, sort_by), so a lookup by key reads few files and row groups.  ``tally`` counts the rows.
    """
    folder = next_version(spark, root, name)
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by, *sort_by)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    if tally:
        out = tally.over(out)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once below the shared checkpoint folder and read it back, so that later
    jobs neither compute it again nor depend on the executors that did."""
    path = work_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def reset_tables(spark: SparkSession, root: str, tables: Mapping[str, T.StructType]) -> None:
    """Drop and recreate tables: each gets a new, empty version with its declared schema."""
    for name, schema in tables.items():
        replace_table(spark, spark.createDataFrame([], schema), root, name)


def append_rows(df: DataFrame, root: str, name: str) -> str:
    """Append ``df`` to an append-only table (a fact): duplicates stay, earlier rows are kept."""
    path = f"{root}/{name}"
    df.write.mode("append").parquet(path)
    return path


def reload_table(spark: SparkSession, df: DataFrame, root: str, name: str, truncate: bool = False) -> str:
    """Insert ``df`` into a versioned table, first emptying it when ``truncate`` is set."""
    current = None if truncate else read_current(spark, root, name)
    rows = df if current is None else current.select(*df.columns).unionByName(df)
    return replace_table(spark, rows, root, name)
