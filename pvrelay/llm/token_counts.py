"""Exact token counts of every prefix of a text, for truncation and budget questions.

Within a piece of text, the encoding of its first i bytes ends in exactly one token that can
follow the encoding of the bytes before it, so the count at i is one more than the count where
that token starts.  One pass fills the counts of all prefixes; sums over pieces extend them to the
whole text.  The stored counts then answer how many tokens any prefix has, or how much of a text
fits a budget, without encoding it again.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvrelay.config import ship_package, spread_for_python
from pvrelay.llm.byte_bpe import CACHED_PIECES, SPLIT, ByteBpe, read_tokenizer

# Their first two characters alone split into two pieces.
_LONG_ENDINGS = ("'re", "'ve", "'ll")
_NEVER = 1 << 62


class PrefixCounter:
    """Counts the tokens of all prefixes of a text under one vocabulary."""

    def __init__(self, bpe: ByteBpe) -> None:
        self.bpe = bpe
        self.longest = max(map(len, bpe.ids))
        parts = {merged: (rank, *pair) for pair, (rank, merged) in bpe.merges.items()}
        self.right_edge = {i: self._edge(i, parts, 2) for i in bpe.token_bytes}
        self.left_edge = {i: self._edge(i, parts, 1) for i in bpe.token_bytes}
        self.piece_counts = lru_cache(CACHED_PIECES)(self._piece_counts)
        self.may_follow = lru_cache(4 * CACHED_PIECES)(self._may_follow)

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, int]]:
        """The tokens at one end of ``token`` as it is merged from bytes, each with the rank of
        the merge that ends it."""
        edge = [(token, _NEVER)]
        while token in parts:
            rank, token = parts[token][0], parts[token][side]
            edge.append((token, rank))
        return edge[::-1]

    def _may_follow(self, first: int, second: int) -> bool:
        """Whether two tokens stay apart when their bytes are encoded together.

        Replays both tokens' merges in order of rank; they stay apart if the pair at their
        border never comes first.  Of equal pairs, the left one merges first.
        """
        left, right, merges = self.right_edge[first], self.left_edge[second], self.bpe.merges
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            border = merges.get((a, b))
            if border and border[0] < a_ends and border[0] <= b_ends:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _piece_counts(self, piece: str) -> bytes:
        """Counts after each character of a piece, as packed 32-bit numbers."""
        data = piece.encode()
        ids, may_follow, longest = self.bpe.ids, self.may_follow, self.longest
        last, counts = [-1], [0]
        for end in range(1, len(data) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = ids.get(data[start:end])
                if token is not None and (start == 0 or may_follow(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        if len(data) > len(piece):
            ends = accumulate(len(c.encode()) for c in piece)
            counts = [0, *map(counts.__getitem__, ends)]
        if piece in _LONG_ENDINGS:
            counts[2] = 2
        return array("I", counts[1:]).tobytes()

    def _plain_counts(self, text: str) -> tuple[np.ndarray, str]:
        """Prefix counts of a text without special tokens, and its last piece."""
        pieces = SPLIT.findall(text)
        if not pieces:
            return np.zeros(0, dtype=np.uint32), ""
        counts = np.frombuffer(b"".join(map(self.piece_counts, pieces)), dtype=np.uint32)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ends = np.cumsum(sizes)
        own = counts[ends - 1]
        before = np.cumsum(own, dtype=np.uint32) - own
        counts = counts + np.repeat(before, sizes)
        # White space before a word gives up its last character to the next piece; a prefix that
        # ends right there keeps it.
        if "  " in text or "\n" in text or "\t" in text or not text.isascii():
            for k in range(1, len(pieces)):
                if pieces[k][0].isspace() and pieces[k - 1].isspace():
                    run = self.piece_counts(pieces[k - 1] + pieces[k][0])
                    counts[ends[k - 1]] = before[k - 1] + np.frombuffer(run, dtype=np.uint32)[-1]
        return counts, pieces[-1]

    def counts(self, text: str) -> np.ndarray:
        """The exact number of tokens of ``text[:i + 1]`` for every i."""
        parts, base = [], 0
        for plain, special in self.bpe.segments(text):
            counts, tail = self._plain_counts(plain)
            parts.append(counts + np.uint32(base))
            total = base + (int(counts[-1]) if len(counts) else 0)
            if special is not None:
                # A special token cut short is ordinary text, which can join the piece before.
                cut = self._plain_counts(tail + special[:-1])[0]
                head = total - (int(self._plain_counts(tail)[0][-1]) if tail else 0)
                parts.append(cut[len(tail) :] + np.uint32(head))
                parts.append(np.array([total + 1], dtype=np.uint32))
                total += 1
            base = total
        return np.concatenate(parts)


_counters: dict[str, PrefixCounter] = {}


def shared_counter(tokenizer_json: str) -> PrefixCounter:
    """One counter, with its caches, per Python worker."""
    if tokenizer_json not in _counters:
        _counters.clear()
        _counters[tokenizer_json] = PrefixCounter(ByteBpe(tokenizer_json))
    return _counters[tokenizer_json]


def count_tokens(
    df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    budget: int = 1024,
    keep_prefix_counts: bool = False,
) -> DataFrame:
    """Per row: ``id, n_bytes, n_tokens, budget_chars`` and, if asked for, ``prefix_counts``.

    ``budget_chars`` is the length of the longest prefix with at most ``budget`` tokens.
    ``prefix_counts[i]`` is the exact token count of the first i + 1 characters, for questions
    about other budgets and cuts.  A null or empty text has no bytes, tokens or characters.  Ids
    may repeat or be null; other columns are ignored.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    ship_package(spark)
    source = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    id_type = df.select(id_col).schema[0].dataType.simpleString()
    schema = f"id {id_type}, n_bytes long, n_tokens long, budget_chars long"
    schema += ", prefix_counts array<int>" if keep_prefix_counts else ""

    def count(batches):
        counter = shared_counter(source.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, kept = [], []
                for text in part.column(1).to_pylist():
                    counts = counter.counts(text or "")
                    fits = np.flatnonzero(counts <= budget)
                    rows.append((int(counts[-1]) if len(counts) else 0, int(fits[-1]) + 1 if len(fits) else 0))
                    if keep_prefix_counts:
                        kept.append(counts.astype(np.int32))
                out = {
                    "id": part.column(0),
                    "n_bytes": part.column(2),
                    "n_tokens": pa.array([r[0] for r in rows], pa.int64()),
                    "budget_chars": pa.array([r[1] for r in rows], pa.int64()),
                }
                if keep_prefix_counts:
                    out["prefix_counts"] = pa.array(kept, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(out)

    given = df.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return spread_for_python(given).mapInArrow(count, schema).withColumnRenamed("id", id_col)
