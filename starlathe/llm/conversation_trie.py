"""Conversation prefix trie: which openings conversations share, and what sharing them saves.

A node stands for the first turns of one or more conversations.  Turns are numbered by a dictionary,
and conversations are sorted by their numbers, so that equal openings lie together.  The sorted
conversations are cut into shards of a fixed size.  Each shard builds ternary search trees, one below
every node for its next turns, from the middle conversation outwards, which keeps them balanced.  A walk
over the nodes, children first, adds up members, leaves and savings.

Only nodes on the way to a shard's first and last conversation can go on in the shards beside it.
These boundary nodes are merged: their sums are added, and what two neighbours both counted is taken
off.  So no opening is too common: its conversations fill many shards, and each sends one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, groupby, takewhile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlathe.llm.batches import stored

ROOT = bytes(16)
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

# ``key`` names a boundary node in all shards, ``parent_key`` the parent if that is one.  ``ends`` is the
# digest of the conversations that end at a node or, for boundary nodes, the list of this shard.
NODE = "shard long, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, " \
       "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
EDGES = "first array<long>, last array<long>, words array<long>"
NODE_NAMES = [field.split()[0] for field in NODE.split(", ")]
ARROW = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}


def _record_batches(rows: Iterable[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows in the given columns, a few thousand at a time."""
    schema = pa.schema([(name, ARROW[kind]) for name, kind in (field.split() for field in columns.split(", "))])
    for part in batched(rows, 5_000):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*part), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names))


def _keys(turns: list[int]) -> list[bytes]:
    """The keys of all nodes on the way along ``turns``, the root's first."""
    return list(accumulate(turns, lambda key, turn: hashlib.blake2b(key + turn.to_bytes(8, "little", signed=True), digest_size=16).digest(), initial=ROOT))


class Trie:
    """The trie of one shard.  Node 0 is the root, and parents come before their children."""

    def __init__(self) -> None:
        self.turn, self.words, self.depth, self.parent = [None], [0], [0], [-1]
        self.low, self.high, self.below = [-1], [-1], [-1]  # turns before and after this one, and those that follow it

    def _new(self, turn: int, words: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.words, words), (self.depth, self.depth[parent] + 1), (self.parent, parent)):
            column.append(value)
        for column in (self.low, self.high, self.below):
            column.append(-1)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int]) -> int:
        """Add a conversation and return the node at its end."""
        node = 0
        for turn, count in zip(turns, words):
            links, at = self.below, node
            while (found := links[at]) >= 0 and self.turn[found] != turn:
                links, at = (self.low if turn < self.turn[found] else self.high), found
            if found < 0:
                found = links[at] = self._new(turn, count, node)
            node = found
        return node


def _middle_first(size: int) -> Iterator[int]:
    """All numbers below ``size``, the middle of each range before its halves."""
    ranges = [(0, size)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def shard_nodes(shard: int, members: list[tuple[list[int], list[int], int]]) -> Iterator[tuple]:
    """The nodes of sorted conversations ``(turns, words, conv_id)``, in the columns of ``NODE``."""
    distinct = [(turns, list(group)) for turns, group in groupby(members, key=lambda member: member[0])]
    trie, end_of = Trie(), {}
    for i in _middle_first(len(distinct)):
        turns, group = distinct[i]
        end_of[trie.insert(turns, group[0][1])] = [conv for _, _, conv in group]
    size = len(trie.turn)
    smallest, n_convs, n_children, n_leaves, saved = [None] * size, [0] * size, [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if own := end_of.get(node):
            n_convs[node] += len(own)
            smallest[node] = own[0] if smallest[node] is None else min(own[0], smallest[node])
        n_leaves[node] = n_leaves[node] or 1
        saved[node] += (n_convs[node] - 1) * trie.words[node]
        if (parent := trie.parent[node]) >= 0:
            n_convs[parent] += n_convs[node]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved[parent] += saved[node]
            smallest[parent] = smallest[node] if smallest[parent] is None else min(smallest[node], smallest[parent])
    key = {}
    for turns in (members[0][0], members[-1][0]):
        node = trie.insert(turns, turns)  # it is there already: this finds its end
        for name in reversed(_keys(turns)):
            key[node], node = name, trie.parent[node]
    for node in range(size):
        parent, ends = trie.parent[node], ",".join(map(str, end_of.get(node, ())))
        if node not in key:
            ends = hashlib.sha256(ends.encode()).hexdigest()
        yield (
            shard, key.get(node), key.get(parent), trie.depth[node], smallest[node], smallest[parent] if parent >= 0 and parent not in key else None,
            n_convs[node], n_children[node], n_leaves[node], saved[node], ends,
        )


def _cut(members: Iterator[tuple], shard_turns: int) -> Iterator[list[tuple]]:
    """The conversations in shards of about ``shard_turns`` turns, each conversation counting one more."""
    shard, size = [], 0
    for member in members:
        shard.append(member)
        size += len(member[0]) + 1
        if size >= shard_turns:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _shards(sorted_members: DataFrame, shard_turns: int) -> DataFrame:
    """The nodes of every shard, and one row more with its first and last conversation."""

    def rows(members: Iterator[tuple]) -> Iterator[tuple]:
        first = TaskContext.get().partitionId() << 32
        for number, shard in enumerate(_cut(members, shard_turns), first):
            yield from (node + (None, None, None) for node in shard_nodes(number, shard))
            yield number, *[None] * (len(NODE_NAMES) - 1), shard[0][0], shard[-1][0], shard[-1][1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _record_batches(rows(_rows(batches, ["turns", "words", "conv_id"])), f"{NODE}, {EDGES}")

    return sorted_members.mapInArrow(run, f"{NODE}, {EDGES}")


def twice_counted(shard: int, last: list[int], words: list[int], first: list[int]) -> Iterator[tuple]:
    """What to add to the nodes that a shard ending with the conversation ``last`` shares with the next
    one, which starts with ``first``: both counted them as children, and their words once too often."""
    shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(last, first)))
    keys = _keys(last[:shared])
    words_from = [0, *accumulate(reversed(words[:shared]))][::-1]
    for depth, key in enumerate(keys):
        parent_key = keys[depth - 1] if depth else None
        yield shard, key, parent_key, depth, None, None, 0, -(depth < shared), -(shared == len(last)), words_from[max(depth - 1, 0)], ""


def _merged(boundary: DataFrame) -> DataFrame:
    """One row for each boundary node from its rows, which come sorted by key and shard."""

    def merged(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, parts in groupby(rows, key=lambda row: row[1]):
            digest, comma, smallest, sums = hashlib.sha256(), b"", None, [0] * len(SUMS)
            for shard, _, parent_key, depth, conv_id, _, *counts, ends in parts:
                if ends:
                    digest.update(comma + ends.encode())
                    comma = b","
                if conv_id is not None:
                    smallest = conv_id if smallest is None else min(smallest, conv_id)
                sums = [a + b for a, b in zip(sums, counts)]
            yield shard, key, parent_key, depth, smallest, None, *sums, digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _record_batches(merged(_rows(batches, NODE_NAMES)), NODE)

    return boundary.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(run, NODE)


def coded_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns, words)``: every conversation as the dictionary numbers of its turns, with the
    words of each."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = stored(turns.where("conv_id is not null").select(
        "conv_id", "turn", said.alias("said"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    ), "turns")
    dictionary = stored(rows.select("said").distinct().withColumn("code", F.monotonically_increasing_id()), "turn-dictionary")
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), "code", "words")
    lists = rows.join(dictionary, "said").groupBy("conv_id").agg(F.array_sort(F.collect_list(place)).alias("places"))
    named = conversations.select("conv_id").where("conv_id is not null").distinct().join(lists, "conv_id", "left")
    none = F.array().cast("array<bigint>")
    return named.select("conv_id", *(F.coalesce(f"places.{c}", none).alias(name) for c, name in (("code", "turns"), ("words", "words"))))


def nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 50_000) -> DataFrame:
    """One row for each node of the trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations`` lists every ``conv_id`` if
    some have no turns.  Turns are ordered by ``turn``, null first; turns with the same number are all
    kept, in a fixed order.  A null role or text is an empty one.  Rows without a ``conv_id`` are left
    out, and other columns are not read.  Without conversations there is no node.  A task holds the
    numbers of about ``shard_turns`` turns or of one conversation, never their texts.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, null for the root;
    ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes in the subtree; ``saved_tokens``,
    the words that need no second processing if each opening is processed once; ``ends_sha256``, the
    digest of the sorted, comma-joined ids of the conversations that end here.
    """
    members = stored(coded_conversations(turns, turns if conversations is None else conversations), "coded-conversations")
    found = stored(_shards(members.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id"), shard_turns), "trie-shards")

    edges = found.where("first is not null")
    pairs = edges.select("shard", "last", "words", F.lead("first").over(Window.orderBy("shard")).alias("next")).where("next is not null")

    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches, ["shard", "last", "words", "next"])
        return _record_batches((row for pair in rows for row in twice_counted(*pair)), NODE)

    inner = found.where("first is null and key is null").select(*NODE_NAMES)
    boundary = found.where("key is not null").select(*NODE_NAMES).unionByName(pairs.mapInArrow(corrections, NODE))
    merged = stored(_merged(boundary), "boundary-nodes")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv"))
    below = inner.where("parent_key is not null").unionByName(merged).join(parents, "parent_key", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, F.col("ends").alias("ends_sha256")]
    return inner.where("parent_key is null").select(*columns).unionByName(
        below.withColumn("parent_conv_id", F.col("parent_conv")).select(*columns)
    )
