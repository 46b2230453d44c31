"""Exact copies among documents that arrive in files, against groups of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from starlathe.llm import exact_dedup

ROWS = "doc_id long, text string, file string, digest int"


def expected(rows: list[tuple]) -> set[tuple]:
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {
        (doc_id, ids[0], len(ids), doc_id == ids[0], hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ((t, sorted(i)) for t, i in groups.items()) for doc_id in ids
    }


def made_up(seed: int, first: int) -> list[tuple]:
    choice = random.Random(seed)
    texts = ["a b", "a  b", "a\n\tb", " a b", "a b", "", " ", "\r\n", None, "A b", "é " * 9, "long " * 5_000]
    return [(first + i, choice.choice(texts) if i % 3 else f"text {i} {first}", "x", i) for i in range(80)]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.unhex(F.hex(F.crc32(text) % 3))], ids=["sha256", "colliding"])
def test_groups_of_files_that_arrive_one_after_the_other(spark, digest):
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    rows = []
    for first in (1000, 0, 500):  # a later file can hold smaller ids
        new = made_up(first, first)
        rows += new
        spark.createDataFrame(new, ROWS).repartition(2).write.mode("append").parquet(folder)
        for _ in range(2):  # the second call finds no new file
            found = exact_dedup.deduplicate(spark, folder, spark.read.parquet(folder).schema, root, digest)
            got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()]
            assert sorted(got) == sorted(row[:4] for row in expected(rows))
    if digest is exact_dedup.sha256:
        assert {(r.doc_id, bytes(r.digest).hex()) for r in found.collect()} == {(row[0], row[4]) for row in expected(rows)}


def test_null_and_repeated_ids_and_no_rows(spark):
    folder = tempfile.mkdtemp()
    schema = spark.createDataFrame([], ROWS).schema
    spark.createDataFrame([], ROWS).write.mode("append").parquet(folder)
    root = tempfile.mkdtemp()
    assert exact_dedup.deduplicate(spark, folder, schema, root).count() == 0
    rows = [(None, "a", "", 0), (7, "a", "", 0), (7, "a", "", 0), (None, "b", "", 0), (None, "b", "", 0)]
    spark.createDataFrame(rows, ROWS).coalesce(1).write.mode("append").parquet(folder)
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(spark, folder, schema, root).collect()]
    assert sorted(got, key=str) == sorted([(None, 7, 3, False), (7, 7, 3, True), (7, 7, 3, False), (None, None, 2, True), (None, None, 2, False)], key=str)
