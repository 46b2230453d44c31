"""Tables in hash buckets, for merges that touch few rows and for removing rows for good.

A row lies in the bucket that its key's hash names.  A merge reads the buckets that its batch falls in
and writes these as a new version; readers take the newest finished copy of every bucket.  A job lost
halfway leaves the earlier copies in use.

Superseded copies stay, as with all versioned tables, until rows are removed for good.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.operators.checks import require
from starlathe.sources.storage import BUCKET, Tally, bucket_copies, next_version


@dataclass(frozen=True)
class BucketTable:
    """Table ``name`` below ``root``, in ``buckets`` buckets by the column ``key``.  Always open a table
    with the number of buckets it was made with."""

    spark: SparkSession
    root: str
    name: str
    schema: T.StructType
    key: str
    buckets: int = 16

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _read(self, folders: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """The table, or some of its buckets."""
        copies = bucket_copies(self.spark, self.root, self.name)
        return self._read([newest for bucket, (newest, *_) in copies.items() if only is None or bucket in only])

    def gathered(self, rows: DataFrame, derived: Mapping[str, Column] = MappingProxyType({})) -> DataFrame:
        """``rows`` with their buckets, shuffled so that those of a bucket lie together.  Columns in ``derived``
        are computed from the others only after that, so that they are not moved."""
        moved = rows.select(*(c for c in self.schema.names if c not in derived), self._bucket().alias(BUCKET)).hint("rebalance", BUCKET)
        return moved.withColumns(dict(derived)).select(*self.schema.names, BUCKET)

    def write(
        self, rows: DataFrame, placed: Mapping[int, DataFrame] = MappingProxyType({}), tally: Tally | None = None,
        derived: Mapping[str, Column] = MappingProxyType({}),
    ) -> None:
        """Replace the buckets that ``rows`` fall in, and those in ``placed`` by rows that all belong there,
        which need no shuffle.  :meth:`gathered` says what ``derived`` is."""
        folder = next_version(self.spark, self.root, self.name)
        for bucket, content in placed.items():
            content.write.parquet(f"{folder}/{BUCKET}={bucket}")
        placing = self.gathered(rows, derived)
        (tally.over(placing) if tally else placing).write.mode("append").partitionBy(BUCKET).parquet(folder)

    def _empty(self, folder: str) -> None:
        self.spark.createDataFrame([], self.schema).coalesce(1).write.mode("overwrite").parquet(folder)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets that ``batch`` falls in by ``combine(stored rows, batch)``."""
        held = batch.select(*self.schema.names).persist()
        try:
            touched = {row[0] for row in held.select(self._bucket()).distinct().collect()}
            if touched:
                self.write(combine(self.read(touched), held))
        finally:
            held.unpersist()

    def remove(self, keys: Collection) -> None:
        """Remove all rows with these keys, also from superseded copies and lost writes, and make sure
        that none is left.  The table itself is first written without them, so a stop in between
        loses nothing; run it again then."""
        wanted = F.col(self.key).isin(*keys)
        sought = self.spark.createDataFrame([(key,) for key in keys], T.StructType([self.schema[self.key]]))
        touched = {row[0] for row in sought.select(self._bucket()).distinct().collect()}
        if not self.read(touched).where(wanted).isEmpty():
            kept = ~wanted | F.col(self.key).isNull()
            self.write(self._read([]), placed={bucket: self.read([bucket]).where(kept) for bucket in touched})
        current = {newest for newest, *_ in bucket_copies(self.spark, self.root, self.name).values()}
        for bucket, copies in bucket_copies(self.spark, self.root, self.name, finished=False).items():
            for folder in copies:
                if bucket in touched and folder not in current and not self._read([folder]).where(wanted).isEmpty():
                    self._empty(folder)
        everything = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(f"{self.root}/{self.name}")
        require(everything.where(wanted).isEmpty(), f"no row of the removed keys is left in {self.name}")
