"""Corpus operators on small odd tables against brute-force versions."""

import re
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvrelay.config import checkpoint_root
from pvrelay.llm import decontamination, language_id, ngram_join, sharding, vector_search
from pvrelay.llm.training_texts import text_hash, training_texts

WORDS = [f"w{i}" for i in range(400)]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination_equals_brute_force(spark):
    item = " ".join(WORDS[:14])
    docs = [
        (1, "x " + item.upper() + " y", "a"), (2, " ".join(WORDS[3:13]), "b"), (3, " ".join(WORDS[3:12]), "c"),
        (4, None, "d"), (5, "", "e"), (None, "pre Short Item! post", "f"), (7, "short\nitem " * 3, "g"),
        (7, "nothing", "h"), (8, "ΑΣ. " + " ".join(WORDS[5:15]), "i"),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string, n_words string")
    items = spark.createDataFrame([(0, item), (1, "short item"), (2, None), (3, "?!")], "item_id long, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids))
           for r in decontamination.find_contamination(df, items).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    expected = set()
    for doc_id, text, _ in docs:
        ws, hit, found = words(text), set(), set()
        for name, own in (("0", words(item)), ("1", ["short", "item"])):
            n = min(10, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)}
            for i in range(len(ws) - n + 1):
                if tuple(ws[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(name)
        expected.add((doc_id, len(ws), len(hit), tuple(sorted(found))))
    assert got == expected


def _components(docs, size, percent):
    """Brute force over all pairs of (id, text): sorted (id, shingles, smallest id reached)."""
    def shingles(text):
        ws = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        return {tuple(ws[i : i + size]) for i in range(max(1, len(ws) - size + 1))} if ws else set()

    sets = [shingles(t) for _, t in docs]
    links = [[j for j, y in enumerate(sets) if x and y and 100 * len(x & y) >= percent * len(x | y)] for x in sets]
    root = list(range(len(docs)))
    changed = True
    while changed:
        least = [min([root[i], *(root[j] for j in js)]) for i, js in enumerate(links)]
        changed, root = least != root, least
    smallest = {r: min((docs[i][0] for i in range(len(docs)) if root[i] == r and docs[i][0] is not None),
                       default=None) for r in root}
    return sorted(((d[0], len(s), smallest[r]) for d, s, r in zip(docs, sets, root)), key=repr)


def _joined(df, **options):
    got = ngram_join.link_documents(df, **options).collect()
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr)


def test_similar_documents_share_a_component(spark):
    base = WORDS[:60]
    docs = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(10, 22)]
    docs += [(1, " ".join(base)), (2, " ".join(base)), (30, None), (31, " "), (32, "one"),
             (33, "One"), (None, "one"), (40, " ".join(WORDS[100:160]))]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, component_id long")
    assert _joined(df, shingle_words=3, percent=90) == _components(docs, 3, 90)


def test_copies_near_the_threshold_lose_no_link(spark):
    # Copies of two texts with some words changed, so that about half of all pairs within a text's
    # copies link; and texts that only share a long passage.
    rng = np.random.default_rng(5)
    docs = []
    for i in range(160):
        words = [f"t{i % 2}x{j}" for j in range(150)]
        for at in rng.integers(0, 150, rng.integers(0, 8)):
            words[at] = f"new{rng.integers(10**6)}"
        docs.append((i, " ".join(words)))
    docs += [(200 + i, " ".join([f"own{i}x{j}" for j in range(40)] + WORDS[:110])) for i in range(40)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    expected = _components(docs, 3, 80)
    assert 42 < len({c for _, _, c in expected}) < 150
    assert _joined(df, shingle_words=3, percent=80) == expected


def test_shards_move_only_into_the_new_one(spark):
    rows = [(i, "é" * (i % 3), i) for i in range(500)] + [(None, None, 1), (None, "a", 2), (7, "é", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    got = sharding.assign_shards(df, 5, rows_per_block=64).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 5) for r in got)
    assert 0 < sum(r.grown_shard == 5 for r in got) < 150
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert {(r.size, r.text_crc32) for r in got if r.doc_id is None} == {(8, 0), (9, 3904355907)}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 16)).round(3)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_by_inner_product(df, k=5).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(300), -scores))[:5]
        hits += len(set(best.tolist()) & set(got[q].values()))
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 15


def test_equal_vectors_rank_by_id(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((30, 48)), 10, axis=0)
    order = rng.permutation(300)
    df = spark.createDataFrame([(int(i), vectors[i % 300].tolist()) for i in order], "vec_id long, embedding array<double>")
    rows = vector_search.nearest_by_inner_product(df, k=20).orderBy("query_id", "rank").collect()
    for a, b in zip(rows, rows[1:]):
        if a.query_id == b.query_id:
            assert (-a.score, a.vec_id) < (-b.score, b.vec_id)
            if a.vec_id // 10 == b.vec_id // 10:
                assert a.score == b.score


def test_languages_and_texts_without_letters(spark):
    # Two made-up languages with different syllables.
    rng = np.random.default_rng(2)
    kinds = {"aa": ["lo", "mi", "ra"], "bb": ["sch", "ung", "eit"]}
    rows = [(i, " ".join("".join(rng.choice(kinds[k], 3)) for _ in range(30)), k)
            for i, k in enumerate(["aa", "bb"] * 30)]
    df = spark.createDataFrame(rows + [(90, "12 !?", "aa"), (91, None, None)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(df.filter("doc_id < 40 or doc_id >= 90"))
    got = {r.doc_id: r for r in language_id.identify_languages(df, model).collect()}
    assert all(got[i].lang_pred == k and not got[i].rejected for i, _, k in rows)
    assert all(got[i].lang_pred == "und" and got[i].rejected and got[i].score == 0 for i in (90, 91))


def test_copies_do_not_crowd_other_texts_out_of_training(spark):
    rows = [(f"text {i}", i % 2) for i in range(12)] * 20
    df = spark.createDataFrame(rows, "text string, toxic int")
    labelled = df.select(text_hash().alias("hash"), F.col("toxic").alias("label"))
    got = training_texts(df, labelled, per_label=4).collect()
    assert len({r.text for r in got}) == len(got) == 8 and sum(r.label for r in got) == 4


@pytest.mark.parametrize("apply", [
    lambda d: ngram_join.link_documents(d),
    lambda d: sharding.assign_shards(d, 3),
    lambda d: decontamination.find_contamination(d, d.withColumnRenamed("doc_id", "item_id")),
], ids=["join", "shards", "contamination"])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_join_leaves_no_shingles_or_shuffles_on_disk(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    def folders():
        return set(Path(checkpoint_root(spark).removeprefix("file:"), "ngram-join").glob("run-*"))

    earlier, old_folders = shuffles(), folders()
    docs = [(i, " ".join(WORDS[i : i + 80])) for i in range(60)]
    ngram_join.link_documents(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=3, percent=90)
    left = [spark.read.parquet(str(folder)).columns for folder in folders() - old_folders]
    assert left and not [columns for columns in left if {"leading", "shingles"} & set(columns)]
    waited = time.monotonic() + 20  # Spark removes the files in the background
    while len(shuffles() - earlier) > 20 and time.monotonic() < waited:
        time.sleep(0.2)
    assert len(shuffles() - earlier) <= 20  # some small counts are not written


def test_classes_that_share_many_shingles_meet_once(spark):
    rows = [(s, node, 100, node, *[0] * 8, list(range(8))) for s in range(50) for node in range(4)]
    bits = ", ".join(f"bits{i} long" for i in range(8))
    held = spark.createDataFrame(rows, f"shingle long, node long, n long, root long, {bits}, lowest array<long>")
    met = held.alias("x").join(held.alias("y"), ngram_join._first_meeting())
    assert met.select("x.shingle").distinct().collect() == [(0,)]
    assert met.count() == 12
