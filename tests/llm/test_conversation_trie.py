"""The prefix trie against one built from plain prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starlathe.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)

    def below(node):
        return [n for n in members if n[:len(node)] == node]

    def words(node):
        return len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    return {
        (
            inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), sum(len(n) == len(node) + 1 for n in below(node)),
            sum(not any(m != n and m[:len(n)] == n for m in below(n)) for n in below(node)),
            sum((len(members[n]) - 1) * words(n) for n in below(node)), hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, inside in members.items()
    }


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 50_000])
def test_nodes_equal_brute_force(spark, shard_turns):
    # Made-up chat turns: few distinct ones, so that openings, whole conversations and ends repeat.
    choice = random.Random(shard_turns)
    said = [("user", "hello there"), ("bot", "hello there"), ("user", " one\ttwo\nthree "), ("", ""), ("user", "é"), ("us", "erhello there")]
    conversations = {conv: choice.choices(said[:choice.choice([1, 2, 6])], k=choice.randrange(6)) for conv in choice.sample(range(-50, 500), 120)}
    conversations |= {1000 + i: [said[0]] * 40 for i in range(30)} | {2000: [said[0]] * 41}
    rows = [(conv, turn, role or None, text or None, "x") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "left out", "x")]
    choice.shuffle(rows)
    listed = spark.createDataFrame([(conv,) for conv in conversations] + [(None,)], "conv_id long")
    found = conversation_trie.nodes(spark.createDataFrame(rows, TURNS), listed, shard_turns).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_nodes(conversations)


def test_turns_without_or_with_equal_numbers_are_kept(spark):
    rows = [(1, 5, "user", "b", ""), (1, None, "user", "a", ""), (2, 0, "user", "a", ""), (2, 1, "user", "b", ""), (3, 4, "user", "c", ""), (3, 4, "user", "c", "")]
    found = {(r.conv_id, r.depth): r for r in conversation_trie.nodes(spark.createDataFrame(rows, TURNS)).collect()}
    assert {at: r.n_convs for at, r in found.items()} == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1}


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie.nodes(spark.createDataFrame([], TURNS)).count() == 0
