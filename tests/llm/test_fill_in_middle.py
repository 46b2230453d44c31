"""Rearranged texts: exact places, exact restoring and the drawn forms."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlathe.llm import fill_in_middle

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def expected(doc_id: int, text: str) -> tuple:
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_transform_against_plain_python(documents):
    choice = random.Random(3)
    signs = ["word", "Été ", "\U0001f600", "\n", "12", "<P", "S>", "a", " ", "\\$1", "z" * 700]
    texts = ["".join(choice.choices(signs, k=choice.randrange(60))) for _ in range(300)]
    texts += ["", None, "a <M> b", "x", "word " * 30_000 + "," * 5_000 + "y" * 40_000]
    found = fill_in_middle.transform(documents(texts).withColumn("form", F.lit(1)))
    assert found.columns == ["doc_id", "lang", "score", "n_chars", *fill_in_middle.ADDED.fieldNames()]
    rows = found.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.restored == text
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)


def test_rows_without_an_id_stay_plain_and_empty_tables_empty(documents, spark):
    rows = spark.createDataFrame([(None, "some text")] * 2, "doc_id long, text string")
    assert [(r.form, r.output) for r in fill_in_middle.transform(rows).collect()] == [("plain", "some text")] * 2
    assert fill_in_middle.transform(documents([])).count() == 0


@pytest.mark.parametrize("error", [1, 20, 127])
def test_rank_index_finds_every_boundary(error):
    steps = np.random.default_rng(error).choice([1, 2, 9, 5_000], 3_000, p=[0.5, 0.3, 0.19, 0.01])
    ends = np.concatenate([[0], np.cumsum(steps)])
    index = fill_in_middle.fit(ends, error)
    assert np.array_equal(index.find(np.arange(len(ends))), ends)
    assert np.abs(index.misses).max() <= error and 1 < len(index.starts) < len(ends)
