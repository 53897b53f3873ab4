"""Periodic stretches of text: the same few words over and over, as loops and templates leave them.

A run is a stretch of words that repeats with some period and that no neighbouring word extends.
Its first word and the word one period later start a maximal pair: two equal stretches that differ
in the word before and in the word after.  So runs need no search of their own.  The suffixes of a
text, in order, form a tree of intervals that share ever fewer words (LCP intervals).  The tree is
walked from the bottom; where two subtrees meet, their positions form the pairs that share exactly
the interval's number of words, and left-word classes tell those that differ in the word before.
Pairs close enough together for their length are the runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvrelay.config import ship_package, spread_for_python

# Texts are searched together until they have this many words; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 17
_BLOCK_BITS = 11


class Run(NamedTuple):
    """``length`` words from word ``start`` on whose smallest period is ``period``."""

    start: int
    length: int
    period: int


class PositionList:
    """Positions of one interval in blocks, so that growing it never moves many of them."""

    def __init__(self, position: int) -> None:
        self.size = 1
        self.blocks = {position >> _BLOCK_BITS: [position]}

    def __iter__(self):
        for block in self.blocks.values():
            yield from block

    def add(self, position: int) -> None:
        """Put a new position in its place."""
        insort(self.blocks.setdefault(position >> _BLOCK_BITS, []), position)
        self.size += 1

    def before(self, position: int, reach: int) -> int | None:
        """The nearest position below ``position``, at most ``reach`` away."""
        number = position >> _BLOCK_BITS
        block = self.blocks.get(number)
        at = bisect_left(block, position) if block else 0
        while not at:
            number -= 1
            if ((number + 1) << _BLOCK_BITS) - 1 < position - reach:
                return None
            block = self.blocks.get(number)
            at = len(block) if block else 0
        return block[at - 1] if block[at - 1] >= position - reach else None

    def after(self, position: int, reach: int) -> int | None:
        """The nearest position above ``position``, at most ``reach`` away."""
        number = position >> _BLOCK_BITS
        block = self.blocks.get(number)
        at = bisect_left(block, position) if block else 0
        while not block or at == len(block):
            number += 1
            if number << _BLOCK_BITS > position + reach:
                return None
            block, at = self.blocks.get(number), 0
        return block[at] if block[at] <= position + reach else None


def repeated_suffixes(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share at least ``shared`` words with another one, in order, with their ranks.

    Ranks by the first 1, 2, 4, ... words come from the ranks before; suffixes found unique leave
    the sort, so text that never repeats itself costs a few sorts in all.  ``words`` are numbered
    from 1.  The second result tells where each suffix starts a group that shares fewer words.
    """
    n = len(words)
    rank = np.zeros(n + 1, dtype=np.int64)
    _, rank[:n] = np.unique(words, return_inverse=True)
    rank[:n] += 1
    seen = 1
    while 2 * seen <= shared:
        pair = rank[:n] * (n + 2)
        pair[: n - seen] += rank[seen:n]
        _, rank[:n] = np.unique(pair, return_inverse=True)
        rank[:n] += 1
        seen *= 2
    sizes = np.bincount(rank[:n])
    rank[:n] = (np.cumsum(sizes) - sizes)[rank[:n]] + 1  # number of smaller suffixes, plus one
    live = np.flatnonzero(sizes[1:].repeat(sizes[1:])[rank[:n] - 1] > 1)
    live = live[np.argsort(rank[live], kind="stable")]
    group = rank[live]
    opens = np.append(True, group[1:] != group[:-1])[: len(live)]
    while len(live):
        # Order within each group by the rank of what follows.
        follows = np.where(live + seen < n, rank[np.minimum(live + seen, n)], 0)
        order = np.lexsort((follows, rank[live]))
        live, follows = live[order], follows[order]
        own = rank[live]
        fresh = np.append(True, (own[1:] != own[:-1]) | (follows[1:] != follows[:-1]))
        if fresh.all():
            break
        first = np.maximum.accumulate(np.where(np.append(True, own[1:] != own[:-1]), np.arange(len(live)), 0))
        starts = np.maximum.accumulate(np.where(fresh, np.arange(len(live)), 0))
        rank[live] = own + starts - first
        seen *= 2
    return live, opens


def shared_words(words: np.ndarray, order: np.ndarray, opens: np.ndarray) -> list[int]:
    """Words that each suffix of ``order`` shares with the one before it; 0 where a group opens.

    A suffix shares at most one word less than the suffix one word longer does, so going through
    the text in order compares each word about once.
    """
    previous = dict(zip(order[1:].tolist(), order[:-1].tolist()))
    for position in order[opens].tolist():
        previous.pop(position, None)
    text, n, found, common, last = words.tolist(), len(words), {}, 0, -2
    for position in sorted(previous):
        other = previous[position]
        common = max(common - 1, 0) if position == last + 1 else 0
        while max(position, other) + common < n and text[position + common] == text[other + common]:
            common += 1
        found[position] = common
        last = position
    return [found.get(position, 0) for position in order.tolist()]


def find_runs(words: np.ndarray, shortest: int = 24, repeats: int = 3) -> list[Run]:
    """All runs of at least ``shortest`` words and ``repeats`` periods, by start, then period.

    ``words`` are whole numbers from 1, equal for equal words.
    """
    shared = -(-shortest * (repeats - 1) // repeats)  # a run's maximal pair is at least this long
    order, opens = repeated_suffixes(words, shared)
    if not len(order):
        return []
    common = shared_words(words, order, opens)
    left_word = [0, *words.tolist()]  # class of each position: the word before it
    periods: dict[tuple[int, int], int] = {}

    def meet(a: PositionList, b: PositionList, depth: int) -> PositionList:
        """Join two subtrees of an interval that shares ``depth`` words.

        Equal stretches that overlap by half or more lie at even distances, all but the first after
        the same word.  So only neighbours can be a maximal pair at the smallest period.
        """
        if a.size < b.size:
            a, b = b, a
        reach = depth // (repeats - 1)
        for position in b:
            left = left_word[position]
            for other in (a.before(position, reach), a.after(position, reach)):
                if other is None or left_word[other] == left:
                    continue
                period = abs(position - other)
                if depth + period >= shortest:
                    run = (min(position, other), depth + period)
                    periods[run] = min(period, periods.get(run, period))
        for position in b:
            a.add(position)
        return a

    open_intervals: list[tuple[int, PositionList]] = []
    last = None
    for position, depth in zip([*order.tolist(), -1], [*common, 0]):
        while open_intervals and open_intervals[-1][0] > depth:
            inner_depth, inner = open_intervals.pop()
            last = meet(inner, last, inner_depth)
        if depth:
            if open_intervals and open_intervals[-1][0] == depth:
                last = meet(open_intervals.pop()[1], last, depth)
            open_intervals.append((depth, last))
        last = PositionList(position)
    return sorted(Run(start, length, period) for (start, length), period in periods.items())


def runs_of_texts(texts: list[list[bytes]], shortest: int = 24, repeats: int = 3) -> list[list[Run]]:
    """The runs of each text, given as its words.

    Texts are searched as one sequence; words are numbered anew in each text and a number used
    once ends it, so nothing repeats across texts.
    """
    numbers, starts, fresh = [], [], count(1)
    for words in texts:
        known = defaultdict(fresh.__next__)
        starts.append(len(numbers))
        numbers.extend(map(known.__getitem__, words))
        numbers.append(next(fresh))
    found: list[list[Run]] = [[] for _ in texts]
    runs = find_runs(np.array(numbers, dtype=np.int64), shortest, repeats)
    owners = np.searchsorted(starts, [run.start for run in runs], side="right") - 1
    for owner, run in zip(owners.tolist(), runs):
        found[owner].append(run._replace(start=run.start - starts[owner]))
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that a run repeats: each run keeps its first period, unless another
    run repeats it."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, [r.start + r.period for r in runs], 1)
    np.add.at(change, [r.start + r.length for r in runs], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _row(words: list[bytes], runs: list[Run]) -> dict:
    top = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)
    lines = "".join(f"{r.start},{r.length},{r.period}\n" for r in runs)
    return {
        "n_runs": len(runs),
        "start": top and top.start,
        "length": top and top.length,
        "period": top and top.period,
        "exponent_milli": top and 1000 * top.length // top.period,
        "runs_sha256": sha256(lines.encode()).hexdigest(),
        "collapsed": b" ".join(collapse(words, runs)),
        "runs": [r._asdict() for r in runs],
    }


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.schema(
    [("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64()),
     ("exponent_milli", pa.int64()), ("runs_sha256", pa.string()), ("collapsed", pa.binary()),
     ("runs", pa.list_(_RUN))]
)


def collapse_runs(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shortest: int = 24,
    repeats: int = 3,
) -> DataFrame:
    """Per row: id, n_runs, the run with most periods (start, length, period, exponent_milli; null
    without runs), runs_sha256, collapsed (the text with each run cut to its first period) and runs.

    Words are separated by ASCII white space and compared byte for byte; ``collapsed`` joins them by
    one space.  Runs have at least ``shortest`` words and ``repeats`` periods and are listed by
    start, then period; ``runs_sha256`` is the digest of that list as text.  Of runs with equally
    many periods the first counts, then the one with the smaller period.  A null or empty text has
    no words and an empty ``collapsed``.  Each row is judged by itself, whatever ids repeat or are
    null; other columns are ignored.
    """
    ship_package(df.sparkSession)
    id_type = df.select(id_col).schema[0].dataType.simpleString()

    def search(batches):
        for batch in batches:
            texts, first, held = [], 0, 0
            for at, text in enumerate(batch.column(1)):
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1]) + 1
                if held >= WORDS_AT_ONCE or at == batch.num_rows - 1:
                    rows = list(map(_row, texts, runs_of_texts(texts, shortest, repeats)))
                    columns = pa.Table.from_pylist(rows, _RESULT).combine_chunks()
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(rows)), *(c.chunk(0) for c in columns.columns)],
                        names=["id", *_RESULT.names],
                    )
                    texts, first, held = [], at + 1, 0

    given = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = spread_for_python(given).mapInArrow(
        search,
        f"id {id_type}, n_runs long, start long, length long, period long, exponent_milli long, "
        "runs_sha256 string, collapsed binary, runs array<struct<start long, length long, period long>>",
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string")).withColumnRenamed("id", id_col)
