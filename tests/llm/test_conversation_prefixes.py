"""Shared prefixes of made-up conversations against plain counting."""

import hashlib
import random
import re

import pytest

from beatlake.llm import conversation_prefixes

CONVERSATIONS = "conv_id bigint, turns array<struct<role string, text string>>, depth int, key string, shard int"


def expected_nodes(conversations: list[tuple]) -> set[tuple]:
    paths = [(c, [(r or "", t or "") for r, t in filter(None, turns or [])]) for c, turns in conversations if c is not None]
    members: dict[tuple, list] = {}
    for conversation, turns in paths:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conversation, len(turns) == depth))
    nodes = set()
    for prefix, found in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c, last in sorted(found) if last)
        nodes.add((min(found)[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(found),
                   sum(len(p) == len(prefix) + 1 for p in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("at_once", [3, 40, conversation_prefixes.TURNS_AT_ONCE])
def test_nodes_equal_plain_counting(spark, monkeypatch, at_once):
    monkeypatch.setattr(conversation_prefixes, "TURNS_AT_ONCE", at_once)
    rng = random.Random(3)
    # Turns made up for the test.
    said = [("user", "hi there"), ("user", "hi"), ("userh", "i"), (None, "a\tb\n c"), ("assistant", None), ("assistant", "é ü")]
    rows = [(i, [said[min(int(rng.expovariate(1)), 5)] for _ in range(rng.randint(0, 5))]) for i in range(120)]
    rows += [(200 + i, [said[0], said[4]]) for i in range(60)]
    rows += [(300, None), (301, []), (None, [said[0]]), (302, [said[1]] * 300), (7, rows[7][1]), (303, [None, said[0], None])]
    found = conversation_prefixes.shared_prefixes(spark.createDataFrame([(*r, 1, "x", 2) for r in rows], CONVERSATIONS)).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == expected_nodes(rows)


def test_no_conversations(spark):
    assert conversation_prefixes.shared_prefixes(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_medians_come_first():
    order = list(conversation_prefixes.medians_first(7))
    assert order[0] == 3 and sorted(order) == list(range(7))
