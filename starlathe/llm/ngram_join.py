"""N-gram Jaccard join: documents whose sets of word shingles are alike, and the groups they form.

Two sets that are alike enough must share a shingle among the first few of each, whatever order all
shingles are put in.  This holds for every order at once, so candidates come from one order and
must also pass two others before their whole sets are compared:

* The first order puts rare shingles first.  A shingle that no other document has makes no candidates,
  and most documents have enough of these to fill their first few, so they are done at once.
* The second and third are two other hashes.

Pairs that differ in too many shingles are mostly known before that, by comparing bitmaps: each bit
tells whether an odd number of a document's shingles fall on it, so two bitmaps differ in no more
bits than the sets do in shingles.

Documents with equal sets are one text from the start.  Among the others, long lists of candidates
are not multiplied out: each is compared with one member of its list, groups are joined, and only
documents that are still in different groups meet again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.llm.batches import list_array, small_batches, stored, texts_of
from starlathe.operators.components import components

BASE = 0x9E3779B97F4A7C15 | 1
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
OTHER_ORDERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))

# The first order counts shingles whose hash lies in this first part of all hashes, and puts the others
# behind them.  With a third of all shingles, the first few of a document nearly always lie in it.
COUNTED = 0.3
FIRST_UNCOUNTED = int(COUNTED * 2**64)
PARITY_WORDS = 8  # 64-bit words in a document's bitmap
PAIRS_PER_ROW = 3  # candidate pairs for each row of a list from which on lists are not multiplied out
TOLD_TO_ALL = 1_000_000  # document ids that may be sent to all tasks instead of dealing out the texts


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * MIX[0]
    x = (x ^ x >> np.uint64(27)) * MIX[1]
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2 ** 64."""
    steps = (np.full(size, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], s[1:]])) for s in steps)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word: A-Z are lower-cased, and words end at ASCII white space."""
    b = np.frombuffer(text.encode().lower(), np.uint8)
    inside = np.concatenate([[False], (b != 32) & ((b < 9) | (b > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    power, inverse = _powers(1 << max(16, len(b).bit_length()))
    codes = b + np.uint64(1)  # a zero byte counts too
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * power[:len(b)])])
    starts, ends = edges[::2], edges[1::2]
    return _mix((sums[ends] - sums[starts]) * inverse[np.minimum(starts, len(inverse) - 1)])


def shingles(text: str, words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle as a whole."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mix(out + hashes[i:len(hashes) - size + 1 + i]) * np.uint64(BASE)
    return np.unique(out)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def parities(hashes: np.ndarray) -> np.ndarray:
    """A bitmap in which each bit is set where an odd number of the hashes fall on it."""
    bits = (hashes >> np.uint64(16)) % np.uint64(64 * PARITY_WORDS)
    odd = np.bincount(bits.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_alike(percent: int) -> Column:
    """False only for pairs of texts whose sizes or bitmaps rule out that they are alike."""
    differ = sum(F.bit_count(F.get("a_parity", F.lit(i)).bitwiseXOR(F.get("b_parity", F.lit(i)))) for i in range(PARITY_WORDS))
    sizes = 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")
    return sizes & ((100 + percent) * differ <= (100 - percent) * (F.col("a_size") + F.col("b_size")))


def _told_if_few(ids: DataFrame) -> DataFrame:
    """Stored ids, sent to all tasks if there are few, so that texts and sets needn't be dealt out anew."""
    return F.broadcast(ids) if ids.count() <= TOLD_TO_ALL else ids


def _first_few(size: int, percent: int) -> int:
    """How many of a set's first shingles are sure to hold one that any set alike has among its own."""
    return size + percent * -size // 100 + 1 if size else 0


def _tokens(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``(id, size, set_key, first_few, tokens)``: how many shingles a document has, a key that equal sets
    share, and all shingles that can be among its first few in the first order."""
    schema = T.StructType([
        documents.schema["id"], T.StructField("size", T.LongType()), T.StructField("set_key", T.BinaryType()),
        T.StructField("first_few", T.IntegerType()), T.StructField("tokens", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(t, words) for t in texts_of(batch)]
            few = [_first_few(len(s), percent) for s in sets]
            tokens = [s[:max(np.searchsorted(s, np.uint64(FIRST_UNCOUNTED)), n)].view(np.int64) for s, n in zip(sets, few)]
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(few, pa.int32()), list_array(tokens, pa.int64())],
                names=schema.names,
            )

    return documents.select("id", "text").mapInArrow(run, schema)


def _candidates(distinct: DataFrame) -> DataFrame:
    """``(id, tokens)``: the first few shingles in the first order, without those that no other document
    has; documents without any are left out."""
    rows = distinct.select("id", F.explode("tokens").alias("shingle"))
    shared = rows.join(rows.groupBy("shingle").count().where("count > 1"), "shingle")
    uncounted = (F.col("shingle") < 0) | (F.col("shingle") >= FIRST_UNCOUNTED)
    in_order = F.array_sort(F.collect_list(F.struct(uncounted.alias("uncounted"), "count", "shingle")))
    ordered = shared.groupBy("id").agg(in_order.alias("shared"))
    left = F.col("first_few") - (F.col("n") - F.size("shared"))  # after those that only this document has
    sizes = distinct.select("id", "first_few", F.size("tokens").alias("n"))
    return ordered.join(sizes, "id").where(left > 0).select("id", F.slice("shared.shingle", F.lit(1), left).alias("tokens"))


def _sketches(documents: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """``(id, size, parity, second, third, shingles)`` of the candidates: their bitmaps, their first
    shingles in the other two orders, and their whole sets."""
    longs, ints = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
    schema = T.StructType([
        documents.schema["id"], T.StructField("size", T.LongType()), T.StructField("parity", longs), T.StructField("second", ints),
        T.StructField("third", ints), T.StructField("shingles", longs),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(t, words) for t in texts_of(batch)]
            firsts = [[_short(np.sort(_mix(s * order))[:_first_few(len(s), percent)]).view(np.int32) for s in sets] for order in OTHER_ORDERS]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(map(len, sets), pa.int64()), list_array([*map(parities, sets)], pa.int64()),
                 *(list_array(few, pa.int32()) for few in firsts), list_array([s.view(np.int64) for s in sets], pa.int64())], names=schema.names,
            )

    return documents.select("id", "text").join(_told_if_few(candidates.select("id")), "id", "left_semi").mapInArrow(run, schema)


def _with_both(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Add columns of ``table`` for both documents of each pair, named ``a_...`` and ``b_...``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def _verified(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs that are alike: they pass the bitmaps and the other two orders, and then their whole sets
    are compared."""
    near = _with_both(pairs, sketches, ["size", "parity", "second", "third"]).where(_may_be_alike(percent))
    near = near.where(F.arrays_overlap("a_second", "b_second") & F.arrays_overlap("a_third", "b_third"))
    compared = _with_both(stored(near.select("a", "b"), "candidates"), sketches, ["shingles"])
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    either = F.size("a_shingles") + F.size("b_shingles") - shared
    return compared.where(100 * shared >= percent * either).select("a", "b")


def _with_short_lists(rows: DataFrame, candidates: DataFrame) -> tuple[DataFrame, Column]:
    """The rows with half of each shingle's hash and, as ``a_list``, those of all the document's candidate
    shingles; and what holds for a pair in the list of its smallest common one only, so that it is made once."""
    def short(shingle: Column) -> Column:
        return F.shiftright(shingle, 32).cast("int")

    lists = candidates.select("id", F.transform("tokens", short).alias("a_list"))
    rows = rows.withColumn("shingle", short(F.col("shingle"))).join(lists, "id")
    return rows, F.array_min(F.array_intersect("a_list", "b_list")) == F.col("shingle")


def _links(candidates: DataFrame, sketches: DataFrame, percent: int) -> DataFrame | None:
    """``(id, component)`` of all texts that are linked; None if none is."""
    links = groups = None
    before = float("inf")
    for turn in count():
        named = candidates.withColumn("group", F.col("id"))
        if groups is not None:
            named = candidates.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
        rows = stored(named.select("id", "group", F.explode("tokens").alias("shingle")), "lists")
        of_group = rows.groupBy("shingle", "group").agg(F.count("*").alias("n"))
        open_lists = of_group.groupBy("shingle").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("done")).where("n * n > done")
        open_lists = stored(open_lists, "open-lists")
        work = open_lists.agg(F.sum("n").alias("rows"), F.sum((F.col("n") * F.col("n") - F.col("done")) / 2).alias("pairs")).first()
        if not work["rows"]:
            return groups
        # Multiply out what is short, and what a turn has hardly shortened: texts that aren't alike.
        last = work["pairs"] <= PAIRS_PER_ROW * work["rows"] or work["pairs"] > 0.7 * before
        before = work["pairs"]
        rows = rows.join(open_lists.select("shingle"), "shingle")
        differ = F.col("group") != F.col("other_group")
        if last:
            rows, once = _with_short_lists(rows, candidates)
            rows = rows.join(sketches.select("id", F.col("size").alias("a_size"), F.col("parity").alias("a_parity")), "id")
            others = rows.withColumnsRenamed({"a_size": "b_size", "a_parity": "b_parity", "a_list": "b_list"})
            differ = differ & (F.col("id") < F.col("other_id")) & _may_be_alike(percent) & once
        else:
            others = rows.groupBy("shingle").agg(F.min_by(F.struct("id", "group"), F.xxhash64("id", F.lit(turn))).alias("one")).select("shingle", "one.*")
        pairs = rows.join(others.withColumnsRenamed({"id": "other_id", "group": "other_group"}), "shingle").where(differ)
        pairs = pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
        new = stored(_verified(pairs, sketches, percent), "links")
        links = new if links is None else links.union(new)
        groups = stored(components(links), "groups")
        if last:
            return groups


def group(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document.

    Two documents are linked when their sets of ``words``-word shingles share at least ``percent``
    percent of all shingles in either.  ``component_id`` is the smallest id that a document reaches
    by links, itself included.  A text of fewer words is one shingle; a null, empty or blank text
    has none and is linked with nothing.  Rows with a null id are left out.  Rows that repeat an id
    appear once for each, and texts that one of them is linked with can join the groups of the others.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    sets = stored(_tokens(texts, words, percent), "shingle-sets")
    texts_by_set = stored(sets.where("size > 0").groupBy("set_key").agg(F.min("id").alias("id")), "distinct-sets")
    copies = stored(sets.select("id", "set_key").join(texts_by_set.withColumnRenamed("id", "first"), "set_key").where("id <> first").select("id", "set_key"), "copies")
    distinct = sets.where("size > 0").join(_told_if_few(copies), ["id", "set_key"], "left_anti")
    candidates = stored(_candidates(distinct), "candidate-lists")
    groups = _links(candidates, stored(_sketches(texts, candidates, words, percent), "sketches"), percent)
    named = texts_by_set.withColumn("component", F.col("id"))
    if groups is not None:
        named = texts_by_set.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    found = sets.select("id", "size", "set_key").join(named.select("set_key", "component"), "set_key", "left")
    return found.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near copies, columns unchanged.

    Every row counts as a document of its own, also where ids are null or repeat.  A null id comes
    after all others, and of rows with the same id one is kept.  Texts without words all stay."""
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = group(rows, words, percent, id_column="_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*documents.columns)
