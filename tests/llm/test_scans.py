"""Personal data and licences against plain regular expressions and brute force.  All addresses and
numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from starlathe.llm import license_scan, personal_data

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
    }[kind]


def base_spans(text: str) -> list[tuple]:
    found = [(m.start(), n, m.end(), kind) for n, (kind, rx) in enumerate(FORMATS.items()) for m in re.finditer(rx, text) if valid(kind, m[0])]
    return [(s, e, k) for s, _, e, k in sorted(found)]


def odd_texts() -> list[str | None]:
    choice = random.Random(1)
    scraps = ["a@b.c", "x.y@mail.example.com", "_d@e.f", "@", ".", " ", "-", "1.2.3.4", "300.1.1.1", "0255.1.1.1", "4242 4242 4242 4242",
              "4242424242424241", "+1 (555) 010-9999", "+", "12", "(", "é", "😀", "\n", "word", "0000000000000000000000000000000001.2.3.4"]
    return [None, "", "1" * 3000, "a" * 100_000, "1.2.3.4 " * 500, *("".join(choice.choices(scraps, k=choice.randint(1, 12))) for _ in range(400))]


def test_known_formats_equal_regular_expressions(documents):
    texts = odd_texts()
    rows = personal_data.with_spans(documents(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.start, s.end, s.kind) for s in row.spans if s.base] == base_spans(texts[row.doc_id] or ""), repr(texts[row.doc_id])


def card(i: int, good: bool) -> str:
    """A made-up number that passes the card check or not."""
    head = f"42424242{i:07d}"
    return next(head + d for d in "0123456789" if luhn(head + d) == good)


def test_patterns_find_identifiers_that_fail_the_check(documents):
    texts = [f"paid with {card(i, True)} today" for i in range(30)] + [f"paid with {card(99, False)}, then left", "room 12 is free", "paid with 12"]
    rows = {r.doc_id: r.spans for r in personal_data.with_spans(documents(texts)).collect()}
    assert [(s.start, s.end, s.kind, s.base) for s in rows[30]] == [(10, 26, "card", False)]
    assert rows[31] == rows[32] == []


def test_patterns_do_not_confirm_themselves(documents):
    texts = [f"{word} {card(i, i % 20 < 11)}" for i in range(60) for word in ("order", "number")[:1 + i % 2]]
    rows = personal_data.with_spans(documents(texts)).collect()
    assert {s.base for r in rows for s in r.spans} == {True}


def test_trusted_patterns_confirm_others(documents):
    shared = [card(i, False) for i in range(5)]
    texts = [
        "card " + card(900, False), *(f"card {x}" for x in shared), *(f"visa {x}" for x in shared),
        *(f"visa {card(100 + i, True)}" for i in range(20)), *(f"card {card(200 + i, True)}" for i in range(5)),
        *(f"w{'x' * i} {card(300 + i, False)}" for i in range(30)),
    ]
    rows = {r.doc_id: r.spans for r in personal_data.with_spans(documents(texts)).collect()}
    assert [(s.kind, s.base) for s in rows[0]] == [("card", False)]
    assert all(rows[d] == [] for d in range(len(texts) - 30, len(texts)))


def secret(i: int) -> str:
    """A made-up secret of 40 hexadecimal signs."""
    return hashlib.sha1(f"made up {i}".encode()).hexdigest()


def test_secrets_are_found_by_name_and_by_learned_shape(documents):
    texts = [
        f'set token = "{secret(0)}" now', f"API_KEY={secret(1)};", f'{{"password": "{secret(2)}"}}', f"TOKEN: {secret(3).upper()}!!",
        *(f"token = {secret(i)}" for i in range(4, 12)), f"it was ({secret(12)}).", "token = none, key 12", "secret santa 2024",
    ]
    rows = personal_data.with_spans(documents(texts)).collect()
    found = {r.doc_id: [(r.text[s.start:s.end].lower(), s.kind, s.base) for s in r.spans] for r in rows}
    assert found == {i: [(secret(i), "secret", False)] if i < 13 else [] for i in range(len(texts))}


def test_a_named_secret_alone_teaches_no_shape(documents):
    rows = personal_data.with_spans(documents([f"secret: {secret(1)}", f"commit {secret(2)}"])).collect()
    assert {r.doc_id: len(r.spans) for r in rows} == {0: 1, 1: 0}


def test_redaction_of_overlaps_and_many_spans(documents):
    texts = ["\ufeffx 1.2.3.4@b.cc\ufeff \U0001f600 a@b.cc \ufeff", "é a@b.cc " * 30_000]
    rows = {r.doc_id: r.text for r in personal_data.redact(documents(texts)).collect()}
    assert rows == {0: "\ufeffx <email>\ufeff \U0001f600 <email> \ufeff", 1: "é <email> " * 30_000}


def test_redaction_replaces_spans_only(documents):
    texts = ["mail é x@y.zz and 10.0.0.1.", "nothing here", None, "+4242424242424242"]
    rows = personal_data.redact(documents(texts))
    assert rows.columns == documents([]).columns
    assert {r.doc_id: r.text for r in rows.collect()} == {0: "mail é <email> and <ip>.", 1: "nothing here", 2: None, 3: "+<card>"}
    assert personal_data.redact(documents([])).count() == 0


def test_rows_that_share_an_id_keep_their_own_spans(documents):
    rows = personal_data.with_spans(documents(["a@b.c", "x", "a@b.c"], ids=[1, 1, None])).collect()
    assert sorted((r.text, len(r.spans)) for r in rows) == [("a@b.c", 1), ("a@b.c", 1), ("x", 0)]


def test_phrases_and_statistics_equal_brute_force():
    choice = random.Random(2)
    automaton = license_scan.Automaton(license_scan.PHRASES, license_scan.TEMPLATES)
    runs = [license_scan.words_of(t) for t in (*license_scan.PHRASES, *license_scan.TEMPLATES)]
    parts = {tuple(r[i:j]) for r in runs for i in range(len(r)) for j in range(i + 1, len(r) + 1)}
    vocabulary = [*{w for r in runs for w in r}, b"other"]
    for _ in range(1500):
        words = choice.choices(vocabulary, k=10)
        at, run = choice.randint(0, 10), choice.choice(runs)
        words[at:at] = run[:choice.randint(0, 9)]
        lengths = [n for n, _ in automaton.statistics([automaton.numbers.get(w, 0) for w in words])]
        assert lengths == [max((n for n in range(1, e + 1) if tuple(words[e - n:e]) in parts), default=0) for e in range(1, len(words) + 1)]
        places = [
            (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.encode().split()
        ]
        _, count, first, last, labels, *_ = automaton.scan(b" ".join(words).decode(), 4, 0.75)
        assert (count, first, last) == (len(places), min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert labels == sorted({label for _, label in places})


def test_license_table(documents):
    texts = [
        "Released under the MIT-License. Under the mit license", "licensed under the GNU general public license, version 3.", None, "",
        "permission is hereby granted to any person obtaining a copy of this software and associated documentation files", "all rights",
    ]
    rows = {r.doc_id: r for r in license_scan.scan(documents(texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (9, 2, 1, 5, ["mit"])
    assert rows[1].labels == ["gpl-3"] and rows[1].base_labels == []
    assert rows[4].labels == ["mit"] and rows[4].spans[0].first == 0
    assert rows[2].n_words == rows[3].n_words == rows[5].score == 0 and rows[2].first_word is None


def test_runs_that_templates_share_count_for_each():
    automaton = license_scan.Automaton(license_scan.PHRASES, license_scan.TEMPLATES)
    notice = "under the terms of the gnu {}general public {} as published by the free software foundation"
    for kind, label in (("", "gpl"), ("lesser ", "lgpl"), ("affero ", "agpl")):
        for word in ("license", "licence"):
            assert automaton.scan(notice.format(kind, word), 4, 0.75)[5] == [label]
    assert automaton.scan(notice.format("", "license").replace("general ", ""), 4, 0.75)[5] == ["gpl"]
    assert automaton.scan("licensed under the gnu general public license", 4, 0.75)[5] == ["gpl-2", "gpl-3"]


def test_places_of_a_run_equal_brute_force():
    templates = {"a b c d a b c e": "x", "b c d a b": "y", "c e a b c": "z"}
    automaton = license_scan.Automaton({"a b": "p"}, templates)
    runs = [t.split() for t in templates]
    for words in (run[i:j] for run in runs for i in range(len(run)) for j in range(i + 1, len(run) + 1)):
        *_, (length, state) = automaton.statistics([automaton.numbers[w.encode()] for w in words])
        expected = [(n, e) for n, run in enumerate(runs, 1) for e in range(len(words), len(run) + 1) if run[e - len(words):e] == words]
        assert length == len(words) and sorted(state.places) == expected


def test_phrases_and_templates_of_one_or_two_words_are_found():
    automaton = license_scan.Automaton({"gpl v3": "gpl-3"}, {"copyleft": "copyleft"})
    assert automaton.scan("It is GPL-v3, a copyleft licence", 4, 0.75)[1:6] == (1, 2, 2, ["gpl-3"], ["copyleft", "gpl-3"])
    assert license_scan.Automaton({}, {"one two three four": "x"}).scan("one two, then three four", 2, 0.75)[5] == ["x"]
