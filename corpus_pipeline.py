"""From raw documents to packed training sequences.

``STAGES`` are applied in order; each takes the documents that the one before kept, and all but the
last return documents with the same columns.  Every stage's result is written before the next one
reads it, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm import line_dedup, ngram_join, packing, personal_data, quality
from starlathe.llm.batches import stored
from starlathe.sources.tables import read_table


def _recounted(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``documents`` and ``n_chars`` brought up to date."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def keep_good_text(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(documents, read_table(spark, tables_dir, "labels"))


def delete_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of lines that repeat an earlier place, and documents that have no text left."""
    changed = line_dedup.delete_repeats(documents).where("n_deleted = 0 or trim(text) <> ''")
    return _recounted(documents, changed)


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one(documents)


def remove_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(documents, personal_data.redact(documents))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 2048 tokens."""
    return packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", delete_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
