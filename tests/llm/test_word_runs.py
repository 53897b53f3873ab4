"""Periodic stretches against a brute-force search over every start and period."""

import random
import time
from hashlib import sha256

import pytest

from pvrelay.llm.word_runs import Run, collapse, collapse_runs, runs_of_texts


def brute_force(words, shortest=24, repeats=3):
    """Every maximal stretch of every period; the smallest period of equal stretches counts."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(shortest, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(Run(s, n, p) for (s, n), p in found.items())


def _periodic_text(rng):
    words = []
    while len(words) < rng.choice([5, 60, 200]):
        unit = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.choice([1, 2, 3, 5, 9, 20]))]
        words += (unit * rng.randint(1, 30))[: rng.randint(1, 90)]
    return words


@pytest.mark.parametrize("shortest, repeats", [(24, 3), (6, 2), (10, 4)])
def test_runs_equal_brute_force(shortest, repeats):
    rng = random.Random(3)
    texts = [_periodic_text(rng) for _ in range(400)] + [[]]
    for words, runs in zip(texts, runs_of_texts(texts, shortest, repeats)):
        assert runs == brute_force(words, shortest, repeats), words


def test_collapsing_keeps_first_periods():
    words = [b"x", *[b"a", b"b"] * 12, b"y"]
    assert collapse(words, [Run(1, 24, 2)]) == [b"x", b"a", b"b", b"y"]


@pytest.mark.parametrize("text", ["a " * 300_000, ("a " * 150_000 + "b ") * 2, "a b c d e f g " * 40_000,
                                  " ".join(str(i % 5000) for i in range(300_000))])
def test_long_periodic_texts_take_linear_time(text):
    started = time.process_time()
    assert runs_of_texts([text.encode().split()])[0]
    assert time.process_time() - started < 30


def test_rows_of_a_table(spark):
    loop = "start " + "again and " * 20 + "end"
    texts = [None, "", " \t\n", "one two", loop, "x\x85y\xa0" * 3, "a " * 24]
    rows = [(i if i % 5 else None, texts[i % 7], 0) for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period int")
    found = collapse_runs(docs)
    by_text = {}
    for r in found.collect():
        by_text.setdefault(r.collapsed, set()).add((r.n_runs, r.start, r.length, r.period, r.exponent_milli))
        if not r.n_runs:
            assert r.runs_sha256 == sha256(b"").hexdigest()
    assert found.count() == 70
    assert by_text == {
        "": {(0, None, None, None, None)},
        "one two": {(0, None, None, None, None)},
        "start again and end": {(1, 1, 40, 2, 20_000)},
        "x\x85y\xa0" * 3: {(0, None, None, None, None)},
        "a": {(1, 0, 24, 1, 24_000)},
    }
    assert collapse_runs(docs.limit(0)).count() == 0
