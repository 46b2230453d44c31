"""Toxicity by compression distance.

Two dictionaries are trained, one on ordinary and one on toxic text.  Each window of a text is
compressed twice, with the ordinary dictionary alone and with both; the bytes that the toxic
dictionary saves say how much of the window it knows.  A logistic curve over the savings of all
windows, fitted on texts that the dictionaries were not trained on, gives the probability.

Most of a toxic text is ordinary too, so the toxic dictionary is trained only on those parts of
words that toxic texts hold significantly more often than ordinary ones.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from starlathe.llm.batches import small_batches, texts_of
from starlathe.llm.labelled import fit_logistic, fitted, logistic

WINDOW_WORDS = 6
PART = 5  # letters in the parts of words that are compared between classes
ORDINARY_BYTES, TOXIC_BYTES = 3000, 1200
STEPS = 6  # savings of a window that are told apart, from 1 byte on
# A trained dictionary starts with tables, which end with the three first offsets 1, 4 and 8.
TABLES_END = struct.pack("<3I", 1, 4, 8)


def windows(text: str) -> list[bytes]:
    words = text.lower().split()
    return [f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode() for i in range(0, len(words), WINDOW_WORDS)]


def _parts(word: str) -> set[str]:
    return {word[i:i + PART] for i in range(len(word) - PART + 1)} or {word}


def telling_parts(toxic: list[str], ordinary: list[str], least: float = 3.0, places: int = 10) -> set[str]:
    """Parts of words whose odds of standing in a toxic text are e ** ``least`` times those of an
    ordinary one, less one standard error, and that stand in ``places`` places of toxic texts or
    more.  A word counts once for each word before it, so copies of a passage count once."""
    found = [{pair for t in texts for w in [t.lower().split()] for pair in zip(["", *w], w)} for texts in (toxic, ordinary)]
    in_toxic, in_ordinary = (Counter(part for _, word in pairs for part in _parts(f" {word} ")) for pairs in found)
    scale = np.log((len(found[1]) + 1) / (len(found[0]) + 1))

    def lower_bound(part: str) -> float:
        a, b = in_toxic[part] + 0.5, in_ordinary[part] + 0.5
        return np.log(a / b) + scale - np.sqrt(1 / a + 1 / b)

    return {p for p, n in in_toxic.items() if n >= places and lower_bound(p) >= least}


def _covered(word: str, parts: set[str]) -> str:
    """The letters of a word that lie in one of ``parts``."""
    if len(word) < PART:
        return word if word in parts else ""
    inside = {j for i in range(len(word) - PART + 1) if word[i:i + PART] in parts for j in range(i, i + PART)}
    return "".join(word[j] for j in sorted(inside))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """At most ``size`` bytes of text, the most useful last, from a dictionary trained on
    ``samples``.  Where there are too few samples to train on, they are taken as they are."""
    try:
        trained = zstandard.train_dictionary(size + 300, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]
    return trained.rpartition(TABLES_END)[2][-size:]


@dataclass(frozen=True)
class ToxicityModel:
    """The contents of both dictionaries, and the curve over a text's savings."""

    ordinary: bytes
    toxic: bytes
    filler: bytes
    curve: np.ndarray

    def _compressor(self, extra: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(
            window_log=14, hash_log=14, chain_log=14, search_log=5, min_match=4, strategy=zstandard.STRATEGY_BTLAZY2,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        content = zstandard.ZstdCompressionDict(self.ordinary + extra, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=content, compression_params=params)

    def savings(self, texts: list[str]) -> np.ndarray:
        """For each text and each number of bytes from 1 on: the share of windows that save as many
        or more, and how many do (as a logarithm)."""
        without, with_toxic = self._compressor(self.filler), self._compressor(self.toxic)
        out = np.zeros((len(texts), 2 * STEPS))
        for row, text in zip(out, texts):
            cut = windows(text)
            if cut:
                saved = np.array([len(without.compress(w)) - len(with_toxic.compress(w)) for w in cut])
                as_many = (saved[:, None] > np.arange(STEPS)).sum(0)
                row[:] = np.concatenate([as_many / len(cut) * 10, np.log1p(as_many)])
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        return logistic(self.savings(texts) @ self.curve[:-1] + self.curve[-1])


def fit(examples: list[tuple[str, int]]) -> ToxicityModel:
    """Train the dictionaries on two thirds of the (text, label) pairs and the curve on the rest.
    Without examples of both classes every text gets the share of toxic examples, or 0."""
    labels = np.array([label for _, label in examples], float)
    learn = np.arange(len(examples)) % 3 != 2
    if len(set(labels[learn])) < 2 or len(set(labels[~learn])) < 2:
        share = min(max(labels.mean() if len(labels) else 0, 1e-6), 1 - 1e-6)
        return ToxicityModel(b"ordinary", b"toxic", b"plain", np.array([*[0.0] * 2 * STEPS, np.log(share / (1 - share))]))
    of_class = [[examples[i][0] for i in np.flatnonzero(learn & (labels == c))] for c in (0, 1)]
    parts = telling_parts(of_class[1], of_class[0])
    telling = [c.encode() for t in of_class[1] for c in sorted(_covered(f" {w} ", parts) for w in set(t.lower().split())) if c]
    common = [w for text in of_class[0] for w in windows(text)]
    toxic = _dictionary(telling, TOXIC_BYTES)
    untrained = ToxicityModel(_dictionary(common, ORDINARY_BYTES), toxic, b" ".join(common[:len(toxic)])[:len(toxic)], np.zeros(2 * STEPS + 1))
    curve = fit_logistic(untrained.savings([examples[i][0] for i in np.flatnonzero(~learn)]), labels[~learn])
    return ToxicityModel(untrained.ordinary, toxic, untrained.filler, curve)


def score(
    documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, label: str = "toxic",
    sample_size: int = 12_000, text_column: str = "text",
) -> DataFrame:
    """Add column ``score`` to every document: the probability (0 to 1) that its label is 1.

    The model is fitted on at most ``sample_size`` labelled documents for which ``learn_from``, a
    condition on the labels' columns, holds.  Null and empty texts have no window and get the
    curve's value at no savings; all other columns stay, and an input column ``score`` is replaced.
    """
    known = labels if learn_from is None else labels.where(learn_from)
    model = documents.sparkSession.sparkContext.broadcast(fitted(fit, documents, known, label, sample_size, text_column))
    rows = documents.drop("score")
    schema = T.StructType([*rows.schema, T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            scores = model.value.scores(texts_of(batch, text_column))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return rows.mapInArrow(run, schema)
