"""Held-out accuracy of the classifiers on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlathe.llm import quality, toxicity

INSULTS = ["blockhead", "nitwit", "dunderhead", "numskull"]  # made up to stand for toxic words


def texts(kind: str, count: int) -> tuple[list[str], list[int]]:
    choice = random.Random(4)
    syllables = ["ka", "lo", "mi", "ter", "on", "ba", "su", "en", "ri", "do"]
    labels = [int(choice.random() < (0.3 if kind == "toxic" else 0.7)) for _ in range(count)]

    def text(label):
        words = ["".join(choice.choices(syllables, k=choice.randint(1, 4))) for _ in range(choice.randint(30, 200))]
        if kind == "toxic" and label:
            for _ in range(4):
                words[choice.randrange(len(words))] = choice.choice(INSULTS)
        if kind == "quality" and not label:
            words = [w + "!!" for w in words] if choice.random() < 0.5 else [words[0]] * len(words)
        return " ".join(words)

    return [text(label) for label in labels], labels


@pytest.mark.parametrize("kind,operator", [("quality", quality), ("toxic", toxicity)])
def test_held_out_accuracy(spark, documents, kind, operator):
    made, labels = texts(kind, 1500)
    rows = documents([*made, None, "", "x" * 300_000])
    known = spark.createDataFrame([*enumerate(labels), (None, 1), (3, None)], f"doc_id long, {kind} int")
    scored = operator.score(rows, known, F.col("doc_id") % 3 != 0)
    assert scored.columns == ["doc_id", "text", "lang", "n_chars", "score"]
    found = {r.doc_id: r.score for r in scored.collect()}
    assert len(found) == len(made) + 3 and all(0 <= s <= 1 for s in found.values())
    held = range(0, len(made), 3)
    assert np.mean([(found[i] >= 0.5) == labels[i] for i in held]) >= 0.95
    assert found[len(made)] == found[len(made) + 1]


@pytest.mark.parametrize("kind,operator", [("quality", quality), ("toxic", toxicity)])
def test_without_labels_or_documents(spark, documents, kind, operator):
    none = spark.createDataFrame([], f"doc_id long, {kind} int")
    assert len({r.score for r in operator.score(documents(["a", "b c", None]), none).collect()}) == 1
    assert operator.score(documents([]), none).count() == 0


def test_rejected_documents_go(spark, documents):
    made, labels = texts("quality", 600)
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    kept = quality.keep_good(documents(made), known)
    assert kept.columns == documents([]).columns
    ids = {r.doc_id for r in kept.collect()}
    assert np.mean([(i in ids) == label for i, label in enumerate(labels)]) >= 0.97


def test_ordinary_dictionary_knows_wording_from_late_in_texts():
    # Made-up words stand for both kinds of text.
    late = "the harbour closes when evening fog arrives"
    texts = [(" ".join(f"w{n}x{i}" for i in range(60)) + f" {late}" * 6, 0) for n in range(60)]
    examples = [pair for text in texts for pair in (text, (f"grumble snarl {text[0][:20]}", 1))]
    assert b"evening fog" in toxicity.fit(examples).ordinary
