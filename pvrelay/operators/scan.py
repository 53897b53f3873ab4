"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(pos)`` sorts each key's whole history in one task.  That is the
cheapest plan while every key is small: one shuffle.  When a single alarm or channel holds a third
of a 100 TB log, its task never finishes.  So keys with more rows than one task should sort are
found first, from a count of a sample, and only their rows are split into blocks of consecutive
positions, which are scanned in two levels:

1. Per (key, block), a partial aggregate summarises the block (its last non-NULL value, its
   maximum or its sum).  There are few summaries, since only hot keys have them.
2. A window over the summaries, partitioned by key alone, carries the summary of all earlier
   blocks into each block.  It sorts one short row per block, never the rows themselves.
3. The carried value is added to its block as one synthetic leading row, and a window
   partitioned by (key, block) finishes the scan.

All rows are shuffled exactly once, by (key, block).  The result equals the single-window scan
whichever keys count as hot and whatever the block size; both only bound how many rows one task
sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvrelay.config import written_copy

# Rows of one key that one task may sort; keys with more are split into blocks.
HOT_ROWS = 1 << 20
# Rows of a hot key that its count is estimated from.
_COUNTED_ROWS = 4096

_BLOCK = "_scan_block"
_MARK = "_scan_mark"
_SUMMARY = "_scan_summary"
_CARRY = "_scan_carry"
_HOT = "_scan_hot"
# Block number of seed rows: before every real block.
SEED_BLOCK = -(1 << 62)


def offset_block(offset: str | Column, offsets_per_block: int) -> Column:
    """Block of a Kafka offset: runs of ``offsets_per_block`` consecutive offsets."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(offsets_per_block)).cast("long")


def time_block(ts: str | Column, micros_per_block: int) -> Column:
    """Block of a timestamp: runs of ``micros_per_block`` microseconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(micros_per_block)).cast("long")


def _over(how: str, col: str, window) -> Column:
    if how == "last":
        return F.last(col, ignorenulls=True).over(window)
    return (F.max if how == "max" else F.sum)(col).over(window)


def _carried(
    blocked: DataFrame, keys: list[str], order: list[str], value: str, how: str, seed: DataFrame | None
) -> DataFrame:
    """Per (key, block), the aggregate of ``value`` over the key's seed and earlier blocks."""
    v = F.col(value)
    if how == "last":
        summary = F.max_by(v, F.when(v.isNotNull(), F.struct(*order)))
    else:
        summary = (F.max if how == "max" else F.sum)(v)
    summaries = blocked.groupBy(*keys, _BLOCK).agg(summary.alias(_SUMMARY))
    if seed is not None:
        summaries = summaries.unionByName(
            seed.select(*keys, F.lit(SEED_BLOCK).cast("long").alias(_BLOCK), v.alias(_SUMMARY))
        )
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return (
        summaries.withColumn(_CARRY, _over(how, _SUMMARY, earlier))
        .filter(F.col(_BLOCK) != F.lit(SEED_BLOCK))
        .select(*keys, _BLOCK, F.col(_CARRY).alias(value))
    )


def hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], hot_rows: int
) -> DataFrame | None:
    """The keys with more than about ``hot_rows`` rows, or None if there are none.

    Rows are counted in a sample taken by position, so few of them are shuffled.  There are at
    most as many hot keys as ``hot_rows`` goes into all rows.
    """
    every = max(1, hot_rows // _COUNTED_ROWS)
    counted = rows.select(*keys, *[c for c in order if c not in keys])
    if every > 1:
        counted = counted.filter(F.pmod(F.xxhash64(*order), F.lit(every)) == 0)
    counts = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col("_rows") > hot_rows // every).select(*keys)
    return None if hot.isEmpty() else written_copy(hot, "hot_keys")


def _mark_hot(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """``rows`` with a flag ``_HOT``; NULL keys can be hot, too."""
    listed = hot.select(*[F.col(k).alias(f"_hot_{i}") for i, k in enumerate(keys)], F.lit(True).alias(_HOT))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_hot_{i}"))
    marked = rows.join(listed, same, "left").drop(*[f"_hot_{i}" for i in range(len(keys))])
    return marked.withColumn(_HOT, F.col(_HOT).isNotNull())


def scan_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
    out: str,
    how: str = "last",
    seed: DataFrame | None = None,
    drop_copies: bool = False,
    hot_rows: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``out``: an aggregate of ``value`` over the same key's rows strictly before each row.

    ``how="last"`` gives the last non-NULL ``value`` in ``order`` (a forward fill, or a backward
    as-of lookup); ``how="max"`` gives the running maximum and ``how="sum"`` the running sum.
    ``block`` must not decrease along ``order`` within a key.  ``seed`` holds ``keys`` and
    ``value`` for a value that precedes every row of its key (saved state from an earlier run).
    With ``drop_copies``, rows whose ``order`` equals the previous row's are copies of one record
    and all but one are dropped; ``order`` must then identify a record within a key.

    Keys with more than ``hot_rows`` rows (:data:`HOT_ROWS` by default; 0 for every key) are split
    into their blocks.  Finding them runs a job on ``rows``, which should be cheap to read.

    ``tasks`` deals the scan into that many tasks.  Without it adaptive execution joins partitions by
    their compressed size, which says little about the memory that sorting well-compressed rows takes.
    """
    if how not in ("last", "max", "sum"):
        raise ValueError(f"unknown scan aggregate {how!r}")
    keys, order = list(keys), list(order)
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    hot = hot_keys(rows, keys, order, hot_rows) if hot_rows else None

    def leading(values: DataFrame) -> DataFrame:
        """Values that precede their block, as rows that sort first in it."""
        return values.filter(F.col(value).isNotNull()).select(*keys, _BLOCK, value, F.lit(0).alias(_MARK))

    whole = F.lit(0).cast("long")  # the one block of a key that is not split
    if hot_rows and hot is None:
        blocked = rows.withColumn(_BLOCK, whole)
        carried = None if seed is None else leading(seed.withColumn(_BLOCK, whole))
    else:
        blocked = rows if hot is None else _mark_hot(rows, keys, hot)
        split = F.lit(True) if hot is None else F.col(_HOT)
        blocked = blocked.withColumn(_BLOCK, F.when(split, block).otherwise(whole))
        if seed is not None and hot is not None:
            seed = _mark_hot(seed, keys, hot)
        carried = leading(_carried(blocked.filter(split), keys, order, value, how,
                                   None if seed is None else seed.filter(split)))
        if seed is not None and hot is not None:
            carried = carried.unionByName(leading(seed.filter(~split).withColumn(_BLOCK, whole)))
        blocked = blocked.drop(_HOT)

    merged = blocked.withColumn(_MARK, F.lit(1))
    if carried is not None:
        merged = merged.unionByName(carried, allowMissingColumns=True)
    if tasks:
        merged = merged.repartition(tasks, *keys, _BLOCK)
    in_block = Window.partitionBy(*keys, _BLOCK).orderBy(_MARK, *order)
    scanned = merged.withColumn(
        out, _over(how, value, in_block.rowsBetween(Window.unboundedPreceding, -1))
    )
    keep = F.col(_MARK) == 1
    if drop_copies:
        same = F.lit(True)
        for c in order:
            same = same & F.col(c).eqNullSafe(F.lag(c).over(in_block))
        scanned = scanned.withColumn("_scan_copy", same & (F.lag(_MARK).over(in_block) == 1))
        keep = keep & ~F.col("_scan_copy")
        return scanned.filter(keep).drop(_MARK, _BLOCK, "_scan_copy")
    return scanned.filter(keep).drop(_MARK, _BLOCK)
