"""Near copies and repeated lines against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlathe.llm import line_dedup, ngram_join


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(texts: list[str | None], size: int, percent: int) -> list[int]:
    sets, group = [shingle_set(t, size) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def corpus(seed: int) -> list[str | None]:
    """Made-up texts: a chain and a cluster of near copies, exact copies, a passage that most texts
    quote, short, blank and missing ones."""
    choice = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(choice.choices(words, k=40))

    def text(n):
        return choice.choices(words, k=n)

    def edited(t, times):
        t = list(t)
        for _ in range(times):
            t[choice.randrange(len(t))] = choice.choice(words)
        return t

    out = [" ".join(text(60)) + " " + passage for _ in range(60)]
    chain = text(120)
    for _ in range(12):
        out.append(" ".join(chain))
        chain = edited(chain, 2)
    middle = text(150)
    out += [" ".join(edited(middle, choice.randint(0, 5))) for _ in range(60)]
    out += [out[0]] * 5 + [out[70].upper(), "two words", "Two  words", "\tword", "É word", "é word", "", " \n", None, "\0 word", "\0\0 word", "word", "word\0"]
    choice.shuffle(out)
    return out


@pytest.mark.parametrize("size,percent,limits", [(4, 85, None), (5, 80, 0.5), (4, 85, 1000)])
def test_groups_equal_brute_force(documents, monkeypatch, size, percent, limits):
    if limits:  # make small lists count as long, or long ones as short
        monkeypatch.setattr(ngram_join, "PAIRS_PER_ROW", limits)
    texts = corpus(size * percent)
    rows = {r.doc_id: r for r in ngram_join.group(documents(texts), size, percent).collect()}
    assert {i: r.n_shingles for i, r in rows.items()} == {i: len(shingle_set(t, size)) for i, t in enumerate(texts)}
    assert [rows[i].component_id for i in range(len(texts))] == brute_groups(texts, size, percent)


def test_groups_of_an_empty_table(documents):
    assert ngram_join.group(documents([])).count() == 0


def test_keep_one_returns_the_input_columns(documents):
    kept = ngram_join.keep_one(documents(["a b c d e f g", "a b c d e f g", "other words", None]))
    assert kept.columns == ["doc_id", "text", "lang", "score", "n_chars"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_keep_one_counts_rows_with_null_or_repeated_ids(documents):
    copy, other, third = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = documents([copy, copy, copy, other, third, third, None], ids=[5, 5, None, 5, None, None, None])
    kept = [(r.doc_id, r.text) for r in ngram_join.keep_one(rows).collect()]
    assert sorted(kept, key=str) == sorted([(5, copy), (5, other), (None, third), (None, None)], key=str)


def test_word_hashes_do_not_depend_on_place():
    hashes = ngram_join.word_hashes("one two one\ttwo  ONE")
    assert len(hashes) == 5 and len(np.unique(hashes)) == 2 and hashes[0] == hashes[4]


def repeated_lines(texts: list[str | None], least: int, long_run: int) -> set[tuple[int, int]]:
    """(document, line) for all lines in runs of ``least`` lines, or in shorter ones of ``long_run``
    words, that repeat an earlier place.  Blank lines don't count."""
    lines = [[x for x in (t or "").split("\n") if x.strip(" ")] for t in texts]
    seen, found = set(), set()
    for d, own in enumerate(lines):
        for i in range(len(own)):
            runs = [tuple(own[i:i + n]) for n in range(1, least + 1) if i + n <= len(own)]
            for run in (r for r in runs if len(r) == least or sum(x.count(" ") + 1 for x in r) >= long_run):
                if run in seen:
                    found |= {(d, i + k) for k in range(len(run))}
                seen.add(run)
    return found


@pytest.mark.parametrize("sizes", [(25, 25), (40, 12), (20, 20, 20), (1, 48, 1)])
def test_short_runs_of_many_words_are_deleted(documents, sizes):
    passages = [[" ".join(f"p{n}l{k}w{i}" for i in range(size)) for k, size in enumerate(sizes)] for n in range(20)]
    texts = ["\n".join([f"before {d}", *passages[d % 20], f"after {d}"]) for d in range(40)]
    short = "\n".join(["x", "a b c", "d e f"])
    rows = {r.doc_id: r for r in line_dedup.delete_repeats(documents([*texts, short, short[2:]])).collect()}
    assert [rows[d].text for d in range(40)] == [*texts[:20], *(f"before {d}\nafter {d}" for d in range(20, 40))]
    assert rows[41].n_deleted == 0


def test_rows_with_one_id_are_documents_of_their_own(documents):
    long_lines = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    texts = ["\n".join(long_lines[:2]), "\n".join(long_lines[1:]), long_lines[2], long_lines[2], long_lines[0]]
    kept = [(r.doc_id, r.text) for r in line_dedup.delete_repeats(documents(texts, ids=[1, 2, 2, 2, None])).collect()]
    assert kept.count((None, long_lines[0])) == 1
    assert {line for _, text in kept for line in text.split("\n") if line} == set(long_lines)
    assert sum(long_lines[1] in text for _, text in kept) == 1


def test_line_dedup_against_brute_force(documents):
    choice = random.Random(5)
    pool = [f"line {i} of the text" for i in range(300)]
    passage, long_line = choice.sample(pool, 9), " ".join(f"x{i}" for i in range(60))
    texts = []
    for i in range(60):
        own = choice.sample(pool, 12)
        at = choice.randrange(12)
        own[at:at] = {0: passage, 1: [long_line], 2: passage[2:4], 3: ["", " "]}[i % 4]
        texts.append("\n".join(own))
    texts += [None, "", "\n\n", texts[3], "a\nb\nc\nd\na\nb\nc\nd"]
    rows = {r.doc_id: r for r in line_dedup.delete_repeats(documents(texts)).collect()}
    sure, allowed = repeated_lines(texts, 4, 50), repeated_lines(texts, 3, 50)
    assert len(sure) > 100
    for d, text in enumerate(texts):
        assert (rows[d].text is None) == (text is None)
        lines = [x for x in (text or "").split("\n") if x.strip(" ")]
        kept = [x for x in (rows[d].text or "").split("\n") if x.strip(" ")]
        for i, line in enumerate(lines):
            if (d, i) in sure:
                assert line not in kept or lines.count(line) > 1, (d, i)
            elif (d, i) not in allowed:
                assert line in kept, (d, i)
        assert rows[d].n_deleted == len(lines) - len(kept)
    assert rows[64].n_lines == 8 and rows[64].n_deleted == 4 and rows[64].text == "a\nb\nc\nd"
    assert line_dedup.delete_repeats(documents([])).count() == 0
    assert set(documents([]).columns) < set(line_dedup.delete_repeats(documents(["x"])).columns)


def test_a_pair_with_many_common_shingles_is_made_once(spark):
    tokens = {1: [5 << 32, 7 << 32, 9 << 32], 2: [7 << 32, 5 << 32], 3: [9 << 32, 7 << 32, -3 << 32], 4: [-3 << 32]}
    candidates = spark.createDataFrame([*tokens.items()], "id long, tokens array<long>")
    rows, once = ngram_join._with_short_lists(candidates.select("id", F.explode("tokens").alias("shingle")), candidates)
    others = rows.withColumnsRenamed({"id": "other_id", "a_list": "b_list"})
    pairs = rows.join(others, "shingle").where((F.col("id") < F.col("other_id")) & once).select("id", "other_id")
    assert sorted(map(tuple, pairs.collect())) == [(1, 2), (1, 3), (2, 3), (3, 4)]
