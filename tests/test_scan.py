"""Blocked per-key scans against a brute-force scan over each whole key."""

import random

import pytest
from pyspark.sql import functions as F

from pvrelay.operators.scan import hot_keys, offset_block, scan_before


def brute(rows, how, seed):
    out = {}
    by_key = {}
    for k, pos, v in rows:
        by_key.setdefault(k, []).append((pos, v))
    for k, items in by_key.items():
        items.sort()
        acc = seed.get(k)
        for pos, v in items:
            out[(k, pos)] = acc
            if v is not None:
                if how == "last":
                    acc = v
                elif how == "max":
                    acc = v if acc is None else max(acc, v)
                else:
                    acc = v if acc is None else acc + v
    return out


@pytest.mark.parametrize("how", ["last", "max", "sum"])
@pytest.mark.parametrize("block", [1, 3, 1000])
@pytest.mark.parametrize("hot_rows", [0, 1, 50, 1 << 60])
def test_scan_matches_brute_force(spark, how, block, hot_rows):
    rnd = random.Random(7)
    rows = []
    for k in ["hot", "b", "c", None]:
        n = 200 if k == "hot" else 20
        offs = rnd.sample(range(1000), n)
        for o in offs:
            rows.append((k, o, rnd.choice([None, rnd.randint(0, 50)])))
    seed = {"b": 7, "hot": 8, "unseen": 9} if how == "last" else {}
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    seed_df = spark.createDataFrame(list(seed.items()), "k string, v bigint") if seed else None
    got = scan_before(df, ["k"], ["pos"], offset_block("pos", block), "v", "out", how=how,
                      seed=seed_df, hot_rows=hot_rows)
    got = {(r.k, r.pos): r.out for r in got.collect()}
    assert got == brute(rows, how, seed)


@pytest.mark.parametrize("hot_rows", [0, 1, 2, 1 << 60])
def test_copies_are_dropped_once(spark, hot_rows):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", 2, None), ("a", 2, None), ("a", 3, 1)]
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    got = scan_before(df, ["k"], ["pos"], offset_block("pos", 2), "v", "out", drop_copies=True,
                      hot_rows=hot_rows)
    assert sorted((r.pos, r.out) for r in got.collect()) == [(1, None), (2, 5), (3, 5)]


def test_only_hot_keys_are_summarised(spark):
    rows = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").alias("pos"))
    found = hot_keys(rows, ["k"], ["pos"], 8192)  # every second row is counted
    assert [r.k for r in found.collect()] == ["hot"]
    assert hot_keys(rows, ["k"], ["pos"], 20_000) is None


def test_one_shuffle_without_hot_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(0, 1000).select(
        (F.col("id") % 3).cast("string").alias("k"), F.col("id").alias("pos"),
        F.col("id").alias("v")).write.parquet(path)
    df = spark.read.parquet(path)
    out = scan_before(df, ["k"], ["pos"], offset_block("pos", 64), "v", "out")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Aggregate" not in plan
