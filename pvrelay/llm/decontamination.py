"""Benchmark decontamination by winnowed word fingerprints, in DataFrame expressions alone.

Of every few consecutive k-word hashes only the smallest is kept, for documents and benchmark
items alike.  Two texts that share a long enough run of words then share a kept hash, so a join on
these few fingerprints misses no document.  Only documents that it finds are compared with the
items' whole windows, which extends each hit to the full span that is shared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvrelay.config import written_copy

# Everything in ASCII but digits and lower-case letters parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Benchmark rows are broadcast only below this count (a few tens of MB).
BROADCAST_ROWS = 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _folded_words(text: Column) -> Column:
    """Words in full lower case: cheaper than ``words``, and equal wherever those are equal."""
    lowered = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ"))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _runs(ws: Column, size: int, each: Callable[[Column], Column], kind: str) -> Column:
    """``each(i)`` for every start i (from 1) of ``size`` consecutive elements."""
    starts = F.sequence(F.lit(1), F.size(ws) - (size - 1))
    return F.when(F.size(ws) >= size, F.transform(starts, each)).otherwise(
        F.array().cast(f"array<{kind}>")
    )


def fingerprints(ws: Column, span: int, gram: int) -> Column:
    """Winnowed hashes: any ``span`` consecutive words hold at least one kept hash.

    Keeps the smallest ``gram``-word hash of every window of ``span - gram + 1`` hashes.
    """
    gram = min(gram, span)
    window = span - gram + 1
    hashes = _runs(ws, gram, lambda i: F.xxhash64(F.slice(ws, i, gram)), "bigint")
    if window == 1:
        return F.array_distinct(hashes)

    def smallest(h: Column) -> Column:
        return _runs(h, window, lambda i: F.least(*(F.get(h, i + (j - 1)) for j in range(window))), "bigint")

    return F.array_distinct(let(hashes, smallest))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    span: int = 10,
    gram: int = 7,
) -> DataFrame:
    """Per document: ``id, n_words, n_hit, spans, item_ids``.

    A window is ``span`` consecutive words of an item, or all words of a shorter item.  ``spans``
    lists the merged runs of document words ``(first, last)``, counted from 1, that occurrences of
    windows cover; ``n_hit`` counts their words; ``item_ids`` names the items, sorted as strings.

    A null or empty text has no words and no hits; an item without words has no windows.  Rows
    that repeat both id and text count once.  Null ids are kept as one more id.  Other columns are
    ignored.  An empty benchmark hits nothing; no documents give no rows.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("ws"))
    items = written_copy(items.filter(F.size("ws") > 0), "decontamination")
    # Items shorter than the span have windows of their own length: at most ``span`` lengths.
    size = F.least(F.size("ws"), F.lit(span))
    lengths = sorted(r[0] for r in items.select(size).distinct().collect()) or [span]

    def item_marks(length: int) -> DataFrame:
        own = items.filter(size == length)
        folded = F.transform("ws", lambda w: F.replace(F.lower(w), F.lit("ς"), F.lit("σ")))
        return own.select(F.explode(let(folded, lambda ws: fingerprints(ws, length, gram))).alias("mark"))

    marks = item_marks(lengths[0])
    for length in lengths[1:]:
        marks = marks.union(item_marks(length))
    marks = written_copy(marks.distinct().withColumn("known", F.lit(True)), "decontamination")

    given = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version")
    )

    def summary(ws: Column) -> Column:
        kept = [fingerprints(ws, length, gram) for length in lengths]
        return F.struct(F.size(ws).alias("n"), F.concat(*kept).alias("marks"))

    probe = (
        given.select("id", "version", let(_folded_words(F.col("text")), summary).alias("s"))
        .select("id", "version", F.col("s.n").alias("n_words"), F.explode_outer("s.marks").alias("mark"))
        .join(_small(marks), "mark", "left")
        .groupBy("id", "version", "n_words")
        .agg(F.max("known").alias("found"))
    )
    probe = written_copy(probe, "decontamination")

    def windows(ws: Column, length: int) -> Column:
        return _runs(
            ws,
            length,
            lambda i: F.struct(
                F.xxhash64(F.lit(length), F.slice(ws, i, length)).alias("window"),
                i.cast("int").alias("first"),
                (i + (length - 1)).cast("int").alias("last"),
            ),
            "struct<window:bigint,first:int,last:int>",
        )

    item_windows = items.select(
        "item",
        F.explode(F.concat(*(F.when(size == n, windows(F.col("ws"), n)).otherwise(
            F.array().cast("array<struct<window:bigint,first:int,last:int>>")) for n in lengths))).alias("w"),
    ).select("item", "w.window").distinct()
    suspects = probe.filter("found").select(F.col("id").alias("suspect")).distinct()
    hits = (
        given.join(suspects, F.col("id").eqNullSafe(F.col("suspect")), "left_semi")
        .select(
            "id",
            "version",
            F.explode(let(words(F.col("text")), lambda ws: F.concat(*(windows(ws, n) for n in lengths)))).alias("w"),
        )
        .select("id", "version", "w.window", "w.first", "w.last")
        .join(_small(written_copy(item_windows, "decontamination")), "window")
        .groupBy("id", "version")
        .agg(
            F.array_sort(F.collect_set(F.struct("first", "last"))).alias("found_spans"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
        .select(F.col("id").alias("hit_id"), F.col("version").alias("hit_version"), "found_spans", "items")
    )
    span_type = "array<struct<first:int,last:int>>"
    merged = F.aggregate(
        "found_spans",
        F.array().cast(span_type),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["last"] + 1 >= s["first"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["first"].alias("first"),
                        F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    joined = probe.join(
        hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version")), "left"
    )
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return joined.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(merged, F.array().cast(span_type)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("item_ids"),
    ).withColumn("n_hit", covered)
