"""The operators of this package applied to the standard tables: one result for every document or
query vector, with digests in place of long texts and lists.

Each function takes the session and the folder of the tables.  Tokenizer files are read from
``tokenizers``, by default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm import (
    exact_dedup, exact_search, fill_in_middle, license_scan, line_dedup, ngram_join, packing, permutation_index, personal_data, quality,
    sentencepiece_codec, toxicity,
)
from starlathe.session import work_dir
from starlathe.sources.tables import read_table, table_path


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int):
    """Which of ``parts`` equal parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def piece_encoding(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests; ``n_bytes`` is
    where the last piece ends in the original text."""
    model = _tokenizer(tokenizers, "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode(read_table(spark, tables_dir, "documents"), model)
    last_end = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long")
    return sentencepiece_codec.decode(encoded.select("doc_id", "ids", last_end.alias("n_bytes")), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "n_bytes",
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or by way of others."""
    return ngram_join.group(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def _classified(scored: DataFrame, parts: int, held: int, least: float) -> DataFrame:
    return scored.select(
        "doc_id", (_remainder(parts) == held).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return _classified(toxicity.score(documents.select("doc_id", "text"), labels, _remainder(3) != 1), 3, 1, 0.7)


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that repeat an earlier place."""
    return line_dedup.delete_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row for each piece."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), _tokenizer(tokenizers, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = license_scan.scan(read_table(spark, tables_dir, "documents"))
    lists = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(lists).drop("spans")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places by known format, and all places."""
    found = personal_data.with_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    counts = map(count, personal_data.FORMATS)
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, on components in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("embedding", F.transform("embedding", lambda x: _steps(x)))
    found = exact_search.top_k(vectors, F.col("id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def _steps(x):
    """Whole steps of 1/256, or the component itself where it is not a finite number."""
    value = x.cast("double")
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), value).otherwise(F.floor(value * 256).cast("double"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure it."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return _classified(quality.score(documents.select("doc_id", "text"), labels, _remainder(5) != 0), 5, 0, 0.3)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty largest inner products of every twentieth vector with all others."""
    return permutation_index.top_k(read_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0, k=20)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with its text, white space aside."""
    schema = read_table(spark, tables_dir, "documents").schema
    found = exact_dedup.deduplicate(spark, table_path(tables_dir, "documents"), schema, work_dir(spark, "exact-copies"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def fill_in_middle_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling gaps, and restored, as digests."""
    found = fill_in_middle.transform(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
