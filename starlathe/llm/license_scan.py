"""Licence scan: one suffix automaton over the words of all templates, through which every text is
streamed.

The automaton accepts every run of words that stands in some template.  Reading a text, it gives
the matching statistics: after each word, the length of the longest run ending there that a
template holds, and all places where it stands in templates.  Runs that cannot be made longer are
chained in order in each template that holds them, and a template is found where a chain covers
enough of its words.

Phrases are short templates that must match word for word; all their places are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.llm.batches import small_batches, texts_of

# Phrases that name a licence.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Sentences that standard licence notices consist of, with their licence.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "under the terms of the gnu affero general public license as published by the free software foundation": "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}

# Letters are lower-cased; every ASCII character that is no letter or digit ends a word.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c not in range(123, 128) else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(TO_WORDS).split()


@dataclass
class State:
    """A set of runs that end at the same places; the longest has ``length`` words."""

    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    places: list[tuple[int, int]] = field(default_factory=list)  # templates, and the words of each read at the run's end
    phrases: list[tuple[int, int]] = field(default_factory=list)  # (words, phrase) that end here


class Automaton:
    """The generalised suffix automaton of phrases and templates, given as text -> label."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str]):
        runs = [words_of(t) for t in (*phrases, *templates)]
        self.labels = [*phrases.values(), *templates.values()]
        self.sizes = [len(r) for r in runs]
        self.phrase_count = len(phrases)
        self.numbers = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for r in runs for w in r))}
        self.states = [State(0)]
        for number, run in enumerate(runs):
            last = 0
            for read, word in enumerate(run, 1):
                last = self._extend(last, self.numbers[word])
                if number >= self.phrase_count:
                    self.states[last].places.append((number, read))
            if number < self.phrase_count:
                self.states[last].phrases.append((len(run), number))
        for state in sorted(self.states[1:], key=lambda s: s.length):
            state.phrases = state.phrases + self.states[state.link].phrases
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].places += state.places

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            old = states[last].next[word]
            return old if states[old].length == states[last].length + 1 else self._split(last, word, old)
        new = len(states)
        states.append(State(states[last].length + 1))
        at = last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            old = states[at].next[word]
            states[new].link = old if states[old].length == states[at].length + 1 else self._split(at, word, old)
        return new

    def _split(self, at: int, word: int, old: int) -> int:
        """Give the shorter runs of state ``old`` a state of their own."""
        states, copy = self.states, len(self.states)
        states.append(State(states[at].length + 1, states[old].link, dict(states[old].next)))
        states[old].link = copy
        while at >= 0 and states[at].next.get(word) == old:
            states[at].next[word] = copy
            at = states[at].link
        return copy

    def statistics(self, words: list[int]) -> Iterator[tuple[int, State]]:
        """After each word: how many of the last words some template holds in a row, and the state."""
        states, at, length = self.states, 0, 0
        for word in words:
            while at and word not in states[at].next:
                at = states[at].link
                length = states[at].length
            at = states[at].next.get(word, 0)
            length = length + 1 if at else 0
            yield length, states[at]

    def scan(self, text: str, least_run: int, least_cover: float) -> tuple:
        """The row of :func:`scan` for one text, without its id."""
        words = words_of(text)
        numbers = [self.numbers.get(w, 0) for w in words]
        places, chains, found = [], {}, {}
        least = max(1, min([least_run, *self.sizes]))
        for stretch in re.finditer(b"\1{%d,}" % least, bytes(map(bool, numbers))):
            held = None
            for i, (length, state) in enumerate(self.statistics(numbers[stretch.start():stretch.end()]), stretch.start()):
                places += [(i + 1 - size, number) for size, number in state.phrases if size <= length]
                if held and length <= held[1]:
                    self._chain(chains, found, *held, least_run)
                held = (i + 1, length, state.places)
            self._chain(chains, found, *held, least_run)
        covers = {n: c / self.sizes[n] for n, (c, *_) in found.items()}
        spans = sorted(
            (found[n][1], found[n][2], self.labels[n]) for n, c in covers.items()
            if c >= least_cover and not any(covers[m] > c and found[m][3] >= found[n][3] for m in covers)
        )
        base = {self.labels[n] for _, n in places}
        score = max([1.0] * bool(places) + list(covers.values()), default=0.0)
        starts = [start for start, _ in places]
        return (
            len(words), len(places), min(starts, default=None), max(starts, default=None), sorted(base),
            sorted(base | {label for *_, label in spans}), score, [{"first": a, "end": b, "label": c} for a, b, c in spans],
        )

    def _chain(self, chains: dict, found: dict, end: int, length: int, places: list[tuple[int, int]], least_run: int) -> None:
        """Add a longest run to the best chain it can follow in each template that holds it, or start
        a new one.  A run follows a chain that ends before it in text and template, no further away
        than the template is long; words that both hold count once."""
        for number, read in places:
            size = self.sizes[number]
            if length < min(least_run, size):
                continue
            near = [c for c in chains.get(number, ()) if end - length - c[2] <= size]
            best = length, end - length, end, frozenset([end]), read
            for covered, first, last, runs, read_before in near:
                more = min(length, end - last, read - read_before)
                if more > 0 and covered + more > best[0]:
                    best = covered + more, first, end, runs | {end}, read
            chains[number] = [*near, best]
            if best[0] > found.get(number, (0,))[0]:
                found[number] = best[:4]


SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
    "score double, spans array<struct<first: long, end: long, label: string>>"
)


def scan(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
    least_run: int = 4, least_cover: float = 0.75, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Find licences in every text; one row for each input row, other columns left out.

    ``n_base``, ``first_word`` and ``last_word`` are the number and the first and last start of all
    places of phrases, ``base_labels`` their labels.  ``labels`` also has the licences of templates
    of which a chain of runs of ``least_run`` words or more covers ``least_cover``, unless another
    template holds the same runs and is covered better; ``spans`` says where.  ``score`` is the largest covered share of a template, 1 for a phrase.  A null or empty
    text has no words and no licence.
    """
    rows = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(SCHEMA)])
    phrases, templates = dict(phrases), dict(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(phrases, templates)
        kinds = [
            *[pa.int64()] * 4, *[pa.list_(pa.string())] * 2, pa.float64(),
            pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("label", pa.string())])),
        ]
        for batch in small_batches(batches):
            columns = zip(*[automaton.scan(t, least_run, least_cover) for t in texts_of(batch)])
            yield pa.RecordBatch.from_arrays([batch[0], *map(pa.array, columns, kinds)], names=schema.names)

    return rows.mapInArrow(run, schema)
