"""Text probabilities: counts and the unigram score by brute force, the mixed model by its laws."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvrelay.llm import context_mixing
from pvrelay.llm.context_mixing import N_CONTEXTS, Mixer, Symbols, score_texts

SCHEMA = "doc_id long, text string, train boolean, n_tokens string"


def _made_up_texts(n):
    """Sentences of an invented language of two word kinds that take turns."""
    rng = random.Random(8)
    short, long = ["ka", "mo", "tu"], ["".join(rng.choices(["ban", "del", "gir", "sot"], k=3)) for _ in range(60)]
    return [" ".join(rng.choice(long if i % 2 else short) for i in range(rng.randint(20, 80))) for _ in range(n)]


def _tokens(text):
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("group_bytes", [16 << 20, 2000])
def test_counts_and_unigram_score_equal_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(context_mixing, "GROUP_BYTES", group_bytes)
    texts = [None, "", "  \t", "Ka KA ka", "É é", "new words here", "x" * 5000, "ka mo " * 3000, *_made_up_texts(40)]
    rows = [(i, t, i % 6 != 5 if i % 7 else None, "") for i, t in enumerate(texts)] + [(3, "Ka KA ka", True, "")] * 2
    found = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("train")).collect()
    counts = Counter(w for _, t, train, _ in rows if train for w in _tokens(t))
    total = sum(counts.values())
    wanted = sorted(
        (i, len(_tokens(t)), sum(counts[w] > 0 for w in _tokens(t)),
         sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in _tokens(t)))
        for i, t, _, _ in rows
    )
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found)
    assert [g[:3] for g in got] == [w[:3] for w in wanted]
    assert np.allclose([g[3] for g in got], [w[3] for w in wanted])
    assert {r.train_tokens for r in found} == {total}
    assert all(r.score < 0 for r in found)


def test_model_learns_and_does_not_depend_on_grouping(spark, monkeypatch):
    texts = _made_up_texts(300)
    rng = random.Random(1)
    shuffled = " ".join(rng.sample(texts[0].split(), len(texts[0].split())))
    rows = [(i, t, i >= 20, "") for i, t in enumerate(texts)] + [(-1, shuffled, False, ""), (-2, texts[0], False, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    first = {r.doc_id: r for r in score_texts(docs, F.col("train")).collect()}
    held_out = [first[i] for i in range(20)]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)
    assert first[-2].score > first[-1].score  # word order counts
    monkeypatch.setattr(context_mixing, "GROUP_BYTES", 3000)
    again = {r.doc_id: r.score for r in score_texts(docs.repartition(5), F.col("train")).collect()}
    assert all(math.isclose(again[i], r.score, rel_tol=1e-5) for i, r in first.items())


def test_digits_of_a_symbol_share_one_probability():
    """Over all values of a symbol, in the same context, the probabilities add up to 1."""
    odds = np.random.default_rng(2).normal(size=1 << context_mixing.TABLE_BITS).astype(np.float32)
    contexts = [np.zeros(1, dtype=np.uint64)] * N_CONTEXTS
    sizes = np.ones(1, dtype=np.int64)
    chances = [10 ** Symbols(np.array([v]), contexts, 8, 0).log10(sizes, odds)[0] for v in range(256)]
    assert math.isclose(sum(chances), 1, rel_tol=1e-4)


def test_mixer_moves_weight_to_the_better_predictor():
    truth = np.random.default_rng(3).integers(0, 2, (4000, 1))
    odds = np.zeros((4000, 1, N_CONTEXTS), dtype=np.float32)
    odds[:, :, 0], odds[:, :, 1] = 4 * truth - 2, 2 - 4 * truth
    mixer = Mixer(1)
    mixer.read(odds, truth)
    assert mixer.weights[0, 0] > 0.5 > 0 > mixer.weights[0, 1]


def test_tables_without_rows_or_training_texts(spark):
    docs = spark.createDataFrame([(None, "some words", None, ""), (None, None, None, "")], SCHEMA)
    found = score_texts(docs, F.col("train")).collect()
    assert [(r.n_known, r.train_tokens, r.score < 0) for r in found] == [(0, 0, True)] * 2
    assert score_texts(docs.limit(0), F.col("train")).count() == 0


def test_places_in_parts_equal_those_one_by_one(monkeypatch):
    rng = np.random.default_rng(4)
    contexts = [rng.integers(0, 2**60, 50).astype(np.uint64) for _ in range(N_CONTEXTS)]
    values = rng.integers(0, 256, 50)
    whole = Symbols(values, contexts, 8, 0)
    monkeypatch.setattr(context_mixing, "SYMBOLS_IN_CACHE", 7)
    single = [Symbols(values[i : i + 1], [c[i : i + 1] for c in contexts], 8, 0).places(slice(0, 1)) for i in range(50)]
    assert whole.places(slice(0, 50)).shape == (8, N_CONTEXTS, 50)
    assert (whole.places(slice(0, 50)) == np.concatenate(single, axis=2)).all()
    assert whole.tally().sum() == 50 * 8 * N_CONTEXTS
