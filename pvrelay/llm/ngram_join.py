"""Similarity join of documents on their word shingles, filtered under several token orders.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold.  If it does,
the first few shingles of both sets, under any order of all shingles, have one in common.  An
order that puts rare shingles first makes such prefixes selective, and a pair must pass under
three different orders before its sets are compared:

1. One pass writes a slim row per text: its set's hash, a bitmap of the set that bounds how far two
   sets differ, and those of its shingles whose hash is low.  All orders put low hashes first, so
   these shingles hold the whole prefix and only they need counting.  Texts with equal sets become
   one class.
2. Spark counts these shingles over all classes.  Each order sorts them by that count, the first
   exactly and the others by its logarithm, and breaks ties in its own way.  A shingle of one class
   links nothing, so a text with enough of them drops out here.
3. Each class is compared with the most typical class on every prefix shingle it shares, which
   links groups of near copies without pairing them all.
4. Those still outside the group that holds most of a shingle's classes are compared with several
   members of it, since copies of one text may each differ too much from the most typical one.
5. Classes on one prefix shingle that are apart even now are paired, unless both lie in its largest
   group.  No link is lost: every skipped pair is connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvrelay.config import ship_package, spread_for_python, temporary_copy, written_copy
from pvrelay.llm.components import connected_components
from pvrelay.llm.text_bytes import (
    ASCII_LOWER,
    WHITESPACE,
    WordHasher,
    mix,
    shingle_hashes,
    text_chunks,
    word_spans,
)

# Shingles counted, as a multiple of the prefix's share of a set.
COUNTED_PREFIXES = 2
# Members of a group that a class outside it is compared with, in turn, before it meets them all.
HUBS = (16, 128)
# Shares of the shingles that are counted one after another, so that only one is on disk at a time.
COUNTING_ROUNDS = 4
# Shingles by which two classes see that they have met already.
LOWEST_SHINGLES = 8
_BITMAP_LONGS = 8
_BITMAP = [f"bits{i}" for i in range(_BITMAP_LONGS)]
# Clusters broadcast the keys of a lookup only below this many rows (8 bytes each).
BROADCAST_ROWS = 500_000


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hasher = WordHasher()
    for first, last, data, bounds in text_chunks(texts):
        data = ASCII_LOWER[data]
        starts, ends = word_spans(data, WHITESPACE)
        words = hasher(data, starts, ends)
        cuts = np.searchsorted(starts, bounds)
        for i in range(last - first):
            yield np.unique(shingle_hashes(words[cuts[i] : cuts[i + 1]], size))


def _leading(shingles: np.ndarray, scrambled: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles that can be in the set's prefix, and how many of them the prefix leaves out."""
    n = len(shingles)
    length = n - (percent * n + 99) // 100 + 1
    low = scrambled < np.uint64(min(COUNTED_PREFIXES * (100 - percent) / 100, 0.999) * 2**64)
    if low.sum() < length:
        return shingles[np.argsort(scrambled)[:length]], 0
    return shingles[low], int(low.sum()) - length


def _features(batches, size: int, percent: int):
    for batch in batches:
        columns: dict[str, list] = {k: [] for k in ("n", "high", "low", "surplus", "leading")}
        bitmaps = []
        for shingles in _shingle_sets(batch.column(1), size):
            scrambled = mix(shingles)
            leading, surplus = _leading(shingles, scrambled, percent) if len(shingles) else (shingles, 0)
            bits = np.zeros(64 * _BITMAP_LONGS, dtype=np.uint8)
            bits[(scrambled % np.uint64(len(bits))).astype(np.int64)] = 1
            bitmaps.append(np.packbits(bits).view(np.int64))
            columns["n"].append(len(shingles))
            columns["high"].append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            columns["low"].append(int(scrambled.sum(dtype=np.uint64).view(np.int64)))
            columns["surplus"].append(surplus)
            columns["leading"].append(leading.view(np.int64))
        out = {"id": batch.column(0)}
        out |= {k: pa.array(v, pa.list_(pa.int64()) if k == "leading" else pa.int64()) for k, v in columns.items()}
        stacked = np.array(bitmaps, dtype=np.int64).reshape(-1, _BITMAP_LONGS)
        out |= {name: pa.array(stacked[:, i]) for i, name in enumerate(_BITMAP)}
        yield pa.RecordBatch.from_pydict(out)


def _prefixes(classes: DataFrame) -> DataFrame:
    """Shingles that several classes share and that lie in a prefix: ``shingle, node, typical``
    and ``in1``, ``in2``, ``in3``, which tell under which orders.

    Unshared shingles come first in every order, so a prefix is what remains of a class's shared
    ones once its ``surplus`` commonest are gone.
    """
    every = classes.select("node", "n", "surplus", F.explode("leading").alias("shingle"))
    with ExitStack() as copies:
        rounds = []
        for k in range(COUNTING_ROUNDS):
            held = every.filter(F.pmod("shingle", F.lit(COUNTING_ROUNDS)) == k)
            shared = held.groupBy("shingle").agg(F.count("*").alias("classes")).filter("classes > 1")
            rounds.append(copies.enter_context(temporary_copy(held.join(shared, "shingle"), "ngram-join")))
        return written_copy(_ranked(reduce(DataFrame.unionByName, rounds)), "ngram-join")


def _ranked(held: DataFrame) -> DataFrame:
    """The prefix shingles among ``held``, the shared shingles of all classes."""
    held = held.withColumn("magnitude", F.floor(F.log2("classes")))
    own = Window.partitionBy("node")
    for k, count in enumerate(("classes", "magnitude", "magnitude"), 1):
        order = own.orderBy(F.desc(count), F.xxhash64("shingle", F.lit(k)), "shingle")
        held = held.withColumn(f"in{k}", F.row_number().over(order) > F.col("surplus"))
    typical = F.sum(F.log2("classes")).over(own) / F.col("n")
    held = held.withColumn("typical", typical).filter("in1 or in2 or in3")
    return held.select("shingle", "node", "typical", "in1", "in2", "in3")


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose similarity is surely below the threshold."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in _BITMAP)
    return (
        (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent)
        & (differ * (100 + percent) <= (n_a + n_b) * (100 - percent))
    )


def _sharing_prefixes(pairs: DataFrame, others: DataFrame) -> DataFrame:
    """The pairs (a, b) whose prefixes under the second and the third order meet as well."""
    x, y = others.alias("x"), others.alias("y")
    return (
        pairs.join(x, F.col("a") == F.col("x.node"))
        .join(y, F.col("b") == F.col("y.node"))
        .filter(F.arrays_overlap("x.prefix2", "y.prefix2") & F.arrays_overlap("x.prefix3", "y.prefix3"))
        .select("a", "b")
    )


def _first_meeting() -> Column:
    """Whether x and y of two groups meet on a shingle and know of no lower one in common.

    Two classes that share many shingles need not meet on each.  They always do on the lowest.
    """
    common = F.array_min(F.array_intersect("x.lowest", "y.lowest"))
    return (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.root") != F.col("y.root"))
        & (F.col("x.shingle") <= F.coalesce(common, "x.shingle"))
    )


def _near(left: DataFrame, right: DataFrame, percent: int, meet: Column | None = None) -> DataFrame:
    """Distinct pairs (a, b) of classes that meet on a shingle and may link by size and bitmap.

    Both sides, x and y, hold ``shingle, node, n`` and bitmaps; ``meet`` may ask for more.
    """
    if meet is None:
        meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") != F.col("y.node"))
    pairs = left.alias("x").join(right.alias("y"), _may_link("x", "y", percent) & meet)
    return pairs.select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    ).distinct()


def _apart(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings of shingles whose classes lie in several groups, with ``root`` and ``largest``."""
    rooted = postings.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = rooted.groupBy("shingle", "root").agg(F.count("*").alias("members"))
    largest = (
        sizes.groupBy("shingle")
        .agg(F.count("*").alias("roots"), F.max_by("root", "members").alias("largest"))
        .filter("roots > 1")
        .select("shingle", "largest")
    )
    return written_copy(rooted.join(largest, "shingle"), "ngram-join")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int):
    """The pairs (a, b) of class nodes whose whole shingle sets reach the threshold."""
    pairs = written_copy(pairs, "ngram-join")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = written_copy(
        classes.join(nodes, "node", "left_semi").select("node", "id", "high", "low"), "ngram-join"
    )
    ids = wanted.select(F.col("id").alias("wanted_id"))
    if wanted.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi")

    def sets(batches):
        for batch in batches:
            found = list(_shingle_sets(batch.column(0), size))
            yield pa.RecordBatch.from_pydict(
                {
                    "high": pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in found], pa.int64()),
                    "low": pa.array([int(mix(s).sum().view(np.int64)) if len(s) else 0 for s in found], pa.int64()),
                    "shingles": pa.array([s.tobytes() for s in found], pa.binary()),
                }
            )

    found = texts.select("text").mapInArrow(sets, "high long, low long, shingles binary")
    found = found.join(wanted, ["high", "low"]).groupBy("node").agg(F.first("shingles").alias("shingles"))

    @F.pandas_udf("boolean")
    def linked(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for s, t in zip(x, y, strict=True):
            s, t = np.frombuffer(s, np.uint64), np.frombuffer(t, np.uint64)
            both = len(np.intersect1d(s, t, assume_unique=True))
            out.append(100 * both >= percent * (len(s) + len(t) - both))
        return pd.Series(out, dtype=bool)

    with temporary_copy(found, "ngram-join") as found:
        left = found.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
        right = found.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
        return written_copy(
            pairs.join(left, "a").join(right, "b").filter(linked("x", "y")).select("a", "b"),
            "ngram-join",
        )


def link_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose word shingles are similar: ``id, n_shingles, component_id``.

    Words are runs of non-blank characters with A-Z lower-cased; a text with fewer than
    ``shingle_words`` words is one shingle.  Two texts link when
    ``100 * |intersection| >= percent * |union|``; ``component_id`` is the smallest id reachable
    by links.  One row per input row, with the id under its own name.  A null, empty or blank
    text has no shingles, links with nothing and is its own component.  Null ids are allowed and
    count as larger than any other; rows that repeat an id are judged by their own text.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, n long, high long, low long, surplus long, leading array<long>, "
        + ", ".join(f"{c} long" for c in _BITMAP)
    )
    found = (
        spread_for_python(docs)
        .mapInArrow(lambda batches: _features(batches, shingle_words, percent), schema)
        .withColumn("node", F.monotonically_increasing_id())
    )
    with temporary_copy(found, "ngram-join") as found:
        features = written_copy(found.drop("surplus", "leading"), "ngram-join")
        some = features.filter("n > 0")
        same_set = written_copy(some.groupBy("high", "low").agg(F.min("node").alias("class")), "ngram-join")
        copies = some.select("node").join(same_set, F.col("node") == F.col("class"), "left_anti")
        copies = written_copy(copies, "ngram-join")
        if copies.count() <= BROADCAST_ROWS:
            copies = F.broadcast(copies)
        prefixes = _prefixes(found.filter("n > 0").join(copies, "node", "left_anti"))
    classes = some.join(same_set.select(F.col("class").alias("node")), "node", "left_semi")
    classes = written_copy(classes, "ngram-join")

    others = prefixes.groupBy("node").agg(
        *(F.collect_list(F.when(F.col(f"in{k}"), F.hash("shingle"))).alias(f"prefix{k}") for k in (2, 3))
    )
    others = written_copy(others, "ngram-join")
    # The most typical class on a shingle leads.
    first = prefixes.filter("in1")
    leaders = (
        first.groupBy("shingle")
        .agg(F.count("*").alias("members"), F.max_by("node", F.struct("typical", "node")).alias("leader"))
        .filter("members > 1")
        .select("shingle", "leader")
    )
    postings = first.select("shingle", "node").join(leaders, "shingle")
    postings = written_copy(postings.join(classes.select("node", "n", *_BITMAP), "node"), "ngram-join")
    met = _near(postings.filter("node <> leader"), postings.filter("node = leader"), percent)
    met = written_copy(met, "ngram-join")
    postings = postings.drop("leader")
    links = _verified(_sharing_prefixes(met, others), classes, docs, shingle_words, percent)
    groups = written_copy(connected_components(links), "ngram-join")

    chance = F.xxhash64("node")
    for count in HUBS:
        apart = _apart(postings, groups)
        hubs = (
            apart.filter("root = largest")
            .groupBy("shingle", F.pmod(chance, F.lit(count)).alias("hub"))
            .agg(F.max_by(F.struct("node", "n", *_BITMAP), chance).alias("leader"))
            .select("shingle", "leader.*")
        )
        again = _near(apart.filter("root <> largest"), hubs, percent)
        again = written_copy(again.join(met, ["a", "b"], "left_anti"), "ngram-join")
        more = _verified(_sharing_prefixes(again, others), classes, docs, shingle_words, percent)
        met, links = met.unionByName(again), links.unionByName(more)
        groups = written_copy(connected_components(links), "ngram-join")

    # Pair what is still apart, leaving out pairs within each shingle's largest group.
    apart = _apart(postings, groups)
    lowest = F.slice(F.array_sort(F.collect_set("shingle")), 1, LOWEST_SHINGLES)
    apart = apart.join(apart.groupBy("node").agg(lowest.alias("lowest")), "node")
    rest = _near(apart.filter("root <> largest"), apart, percent, _first_meeting())
    rest = rest.join(met, ["a", "b"], "left_anti")
    more = _verified(_sharing_prefixes(rest, others), classes, docs, shingle_words, percent)
    if not more.isEmpty():
        groups = written_copy(connected_components(links.unionByName(more)), "ngram-join")

    members = (
        features.join(same_set, ["high", "low"], "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select("id", "node", "n", F.coalesce("root", "class", "node").alias("root"))
    )
    members = written_copy(members, "ngram-join")
    smallest = members.groupBy("root").agg(F.min("id").alias("component_id"))
    return members.join(smallest, "root").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id"
    )
