"""Exact deduplication of documents that arrive as files over time.

Each new file is read once.  Its texts are normalised and hashed, and every row leaves a small record:
the digest of its text, its id, and where its text lies.  A second stream groups these records by
digest.  Its state, kept on disk and never dropped, holds the record of each text's first document
and the number of its copies, so a later run goes on where the last one stopped.

Equal digests are only taken as equal texts after a look at the texts themselves: for every digest
that several rows share, the texts are read again from where they lie and compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.llm.batches import stored
from starlathe.streaming.sources import run_available, stream_files

# Runs of white space that aren't a single space already.
WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
PLACE = ["file", "row"]
GROUPS = "digest binary, first struct<no_id: boolean, doc_id: {}, file: string, row: bigint>, group_size bigint, batch bigint"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _placed(documents: DataFrame, *columns: Column) -> DataFrame:
    return documents.select(*columns, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _record_new_files(spark: SparkSession, path: str, schema: T.StructType, root: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Add the records of files not seen before, and return those of all files as a stream."""
    records = _placed(stream_files(spark, path, schema), F.col("doc_id"), digest(normalised(F.col("text"))).alias("digest"))
    run_available(records.writeStream.format("parquet").outputMode("append"), f"{root}/_records_checkpoint", f"{root}/records")
    return stream_files(spark, f"{root}/records", records.schema)


def _group_new_records(records: DataFrame, root: str) -> None:
    """Bring the groups up to date: the first document of each digest and the number of its rows."""

    def keep(changed: DataFrame, batch: int) -> None:  # a batch that is done again adds the same rows again
        changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{root}/groups")

    run_available(_first(records, "digest").writeStream.outputMode("update").foreachBatch(keep), f"{root}/_groups_checkpoint")


def _first(documents: DataFrame, *keys: str) -> DataFrame:
    """The first document and the number of rows for each key."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *PLACE))
    return documents.groupBy(*keys).agg(first.alias("first"), F.count("*").alias("group_size"))


def _told_apart(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``found``, with rows of one digest and different texts in groups of their own."""
    hits = found.where("group_size > 1").select("doc_id", "digest", *PLACE)
    texts = _placed(documents, F.col("text")).join(hits, PLACE).select("doc_id", "digest", *PLACE, normalised(F.col("text")).alias("content"))
    mixed = stored(texts.select("digest", "content").distinct().groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    if mixed.isEmpty():
        return found
    apart = texts.join(mixed, "digest", "left_semi")
    own = apart.join(_first(apart, "digest", "content"), ["digest", "content"]).select(*PLACE, F.struct("first", "group_size").alias("own"))
    columns = [F.coalesce(f"own.{c}", c).alias(c) for c in ("first", "group_size")]
    return found.join(own, PLACE, "left").select("doc_id", "digest", *PLACE, *columns)


def deduplicate(spark: SparkSession, path: str, schema: T.StructType, root: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take in the new Parquet files at ``path`` and return every row seen so far with its group.

    Texts are equal if they are the same after each run of white space is replaced by one space; a
    null text is empty.  Of equal texts the row with the smallest ``doc_id`` stays, null ids last, and
    of rows with the same id the one that lies first.  Progress and state are kept below ``root``; pass
    it again when files have been added.  Only ``doc_id`` and ``text`` are read.

    Columns: ``doc_id``; ``keep_id``, the id of the row that stays; ``group_size``; ``kept``; ``digest``
    of the normalised text; ``file`` and ``row``, where the text lies.
    """
    _group_new_records(_record_new_files(spark, path, schema, root, digest), root)
    groups = spark.read.schema(GROUPS.format(schema["doc_id"].dataType.simpleString())).parquet(f"{root}/groups")
    newest = F.max_by(F.struct("first", "group_size"), "batch").alias("newest")
    found = spark.read.parquet(f"{root}/records").join(groups.groupBy("digest").agg(newest).select("digest", "newest.*"), "digest")
    told_apart = _told_apart(spark.read.schema(schema).parquet(path), found)
    kept = F.struct(*PLACE) == F.struct(*(f"first.{c}" for c in PLACE))
    return told_apart.select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "digest", *PLACE)
