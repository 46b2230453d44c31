"""Packing of tokenised documents into sequences of one length: concatenate and cut.

All documents are laid end to end in one stream, which is cut every ``length`` tokens.  Two passes
give each document its place.  The first tokenises, and notes each document's place within its
partition; the second adds the number of tokens in all partitions before, a prefix sum over one
number for each partition.  A document that crosses a cut gets a record for each sequence it
touches, so any piece can be found and put together again.  Only the very last sequence has
padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.llm.batches import small_batches, stored, texts_of

# How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class ByteTokenizer:
    """Byte-level BPE read from a ``tokenizer.json`` whose ids follow the order of its merges."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        order = [model["vocab"][m] for m in merged]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or order != sorted(order):
            raise ValueError("not a byte-level BPE whose ids follow its merges")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids of a text, each as four bytes, lowest first."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteTokenizer:
    return ByteTokenizer(definition)


def tokenise(documents: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """First pass: ``(id, part, start, tokens, ids)`` with each document's place in its partition."""
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    rows = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    schema = T.StructType([
        rows.schema[0], T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, place = _tokenizer(definition.value), TaskContext.get().partitionId(), 0
        end = np.uint32(end_id).astype("<u4").tobytes()
        for batch in small_batches(batches):
            ids = [tokenizer.encode(text) + end for text in texts_of(batch)]
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            ends = place + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - sizes), pa.array(sizes), pa.array(ids, pa.binary())],
                names=schema.names,
            )
            place = int(ends[-1])

    return rows.mapInArrow(run, schema)


def pack(
    documents: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row for each piece.

    Returns ``(id, start, length, ids, doc_tokens, sequence_id, offset)``: the piece holds the
    document's tokens from ``start`` on and lies at ``offset`` of its sequence; ``ids`` are its
    tokens, four bytes each, lowest first.  Each document ends with ``end_id``, so a null or empty
    text is one token.  Repeated rows are packed as often as they occur; an empty table gives no
    rows; other columns are left out.

    The tokens are written once below the shared checkpoint folder.  The broadcast prefix sums are
    one row for each partition of the input, whatever its rows.
    """
    tokens = stored(tokenise(documents, tokenizer_path, end_id, id_column, text_column), "tokens")
    total = tokens.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    before = total.select("part", (F.sum("in_part").over(W.orderBy("part")) - F.col("in_part")).alias("before"))
    first = F.col("before") + F.col("start")
    placed = tokens.join(F.broadcast(before), "part").withColumn("first", first)

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("first"), F.lit(0))
        stop = F.least((sequence + 1) * length - F.col("first"), F.col("tokens"))
        return F.struct(
            start.alias("start"), (stop - start).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
            F.col("tokens").alias("doc_tokens"), sequence.alias("sequence_id"),
            (F.col("first") + start - sequence * length).alias("offset"),
        )

    touched = F.sequence(F.floor(F.col("first") / length), F.floor((F.col("first") + F.col("tokens") - 1) / length))
    return placed.select(id_column, F.inline(F.transform(touched, piece)))
