"""Small document tables for the corpus operators, with odd rows among them."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts; ids count from 0.  ``lang`` and ``score`` are there to
    clash with columns that operators add."""

    def make(texts, ids=None):
        rows = [(i, t, None, 7, len(t) if t else None) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, n_chars long").repartition(3)

    return make
