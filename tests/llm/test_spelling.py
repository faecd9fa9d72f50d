"""Spelling variants against plain comparison of all words, on made-up words."""

import random

import numpy as np
import pytest

from beatlake.llm import spelling

COUNTS = "word string, n bigint"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found_variants(words) -> dict[str, tuple]:
    rows = spelling.spelling_variants(words).collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("at_once", [spelling.FILTERED_AT_ONCE, 30])
def test_variants_equal_comparison_of_all_words(spark, monkeypatch, at_once):
    rng = random.Random(7)
    counts = {"".join(rng.choices("abéÿ", k=rng.randint(1, 6))): rng.randint(1, 40) for _ in range(400)}
    counts |= {"x" * 3000: 9, "x" * 2999: 3, "x" * 2999 + "y": 4, "ties": 2, "tiea": 4, "tieb": 4}
    planned = spelling.plan_shards
    monkeypatch.setattr(spelling, "plan_shards", lambda lengths: planned(lengths, at_once))
    extra = spark.createDataFrame([*counts.items(), (None, 5), ("", 5)], COUNTS).selectExpr("*", "1 AS key", "2 AS length", "3 AS form")
    assert found_variants(extra) == expected_variants(counts)


def test_no_words(spark):
    assert found_variants(spark.createDataFrame([], COUNTS)) == {}


def test_filters_miss_no_word():
    words = [f"{a}{b}" for a in "abcdefgh" for b in ["né", "o", "pqrst", "z" * 60]]
    letters = spelling.Letters(words)
    edits = {(words[o], int(k)) for owners, keys, _ in letters.edits() for o, k in zip(owners, keys)}
    keys = dict(zip(words, letters.keys().tolist()))
    assert ("bo", keys["ho"]) in edits and ("ho", keys["bo"]) not in edits
    deleted = spelling.Letters(["zz" + "o", "zo"])
    assert int(deleted.keys()[1]) in np.concatenate([k for _, k, _ in deleted.edits()]).tolist()


def test_words_are_counted_in_lower_case_of_a_to_z(spark):
    texts = spark.createDataFrame([("Éclair éclair ÉCLAIR, étude9étude étude",), (None,), ("",), ("abcd " * 5 + "q" * 70_000,), ("q" * 70_000,)], "body string")
    counts = {r.word: r.n for r in spelling.word_counts(texts, "body", least_count=2).collect()}
    assert counts == {"Éclair": 2, "étude": 3, "q" * 70_000: 2}
