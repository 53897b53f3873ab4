"""Byte-level BPE: vocabulary, text splitting, and merging with a segment tree.

A text is split into pieces by a fixed pattern and each piece's bytes are merged pairwise.  The
merger keeps a segment tree over the ranks of all adjacent pairs: its root is the leftmost pair
of lowest rank, and one merge changes three leaves, so a piece of n bytes takes O(n log n) steps
however long it is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvrelay.config import ship_package, spread_for_python

# Public split pattern of this tokenizer family.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Distinct pieces remembered per Python worker: most pieces of a corpus repeat.
CACHED_PIECES = 250_000
_NONE = 1 << 62


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_names() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    names = {chr(b): b for b in printable}
    others = (b for b in range(256) if b not in set(printable))
    return names | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary read from a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        names = _byte_names()
        vocab = {bytes(names[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = dict(zip(vocab.values(), vocab.keys(), strict=True))
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self._bytes_by_id = np.full(max(self.token_bytes) + 1, None, dtype=object)
        for i, token in self.token_bytes.items():
            self._bytes_by_id[i] = token
        self.ids = vocab
        self.byte_ids = [vocab[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b = (bytes(names[c] for c in side) for side in (a, b))
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        # Strings of special tokens stand for those tokens wherever a text holds them.
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self._special_ids = {t: np.int32(i).tobytes() for t, i in self.special.items()}
        self._pieces: dict[str, bytes] = dict(self._special_ids)
        keys = np.array([a * len(vocab) + b for a, b in self.merges], dtype=np.int64)
        self._rank_of_key = np.argsort(keys)
        self._keys = keys[self._rank_of_key]
        self._merged_by_rank = np.array([m[1] for m in self.merges.values()], dtype=np.int32)
        self._byte_ids = np.array(self.byte_ids, dtype=np.int32)

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one piece's bytes."""
        ids = [self.byte_ids[b] for b in data]
        n = len(ids)
        if n < 2:
            return ids
        merges = self.merges
        width = 1 << (n - 2).bit_length() if n > 2 else 1
        tree = [_NONE] * (2 * width)
        for i in range(n - 1):
            found = merges.get((ids[i], ids[i + 1]))
            if found:
                tree[width + i] = found[0] * n + i  # the lower rank wins, then the left pair
        for i in range(width - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        while tree[1] != _NONE:
            left = tree[1] % n
            gone = after[left]
            ids[left] = merges[ids[left], ids[gone]][1]
            ids[gone] = -1
            following = after[left] = after[gone]
            changed = [(gone, _NONE)] if gone < n - 1 else []
            if following < n:
                before[following] = left
                found = merges.get((ids[left], ids[following]))
                changed.append((left, found[0] * n + left if found else _NONE))
            else:
                changed.append((left, _NONE))
            previous = before[left]
            if previous >= 0:
                found = merges.get((ids[previous], ids[left]))
                changed.append((previous, found[0] * n + previous if found else _NONE))
            for leaf, value in changed:
                at = leaf + width
                tree[at] = value
                at >>= 1
                while at:
                    value = min(tree[2 * at], tree[2 * at + 1])
                    if tree[at] == value:
                        break
                    tree[at] = value
                    at >>= 1
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of id pairs; -1 where a pair does not merge."""
        key = left.astype(np.int64) * len(self.ids) + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._rank_of_key[at], -1)

    def _merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """``merge`` for many short pieces at once: row r of each array belongs to piece r."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        width = 1 << max(1, int(sizes.max() - 1).bit_length())
        never = np.int64(_NONE)
        place = np.arange(width)
        inside = place < sizes[:, None]
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int32)
        ids[:, :width][inside] = self._byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = np.tile(np.arange(-1, width), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * width), never)
        paired = np.nonzero(place + 1 < sizes[:, None])
        ranks = self._ranks(ids[paired], ids[paired[0], paired[1] + 1])
        tree[paired[0], width + paired[1]] = np.where(ranks < 0, never, ranks * width + paired[1])
        level = width >> 1
        while level:
            np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2],
                       out=tree[:, level : 2 * level])
            level >>= 1
        rows = np.flatnonzero(tree[:, 1] != never)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            gone = after[rows, left]
            following = after[rows, gone]
            ids[rows, left] = self._merged_by_rank[rank]
            ids[rows, gone] = -1
            after[rows, left] = following
            before[rows, np.minimum(following, width)] = left
            previous = before[rows, left]
            changed = [(gone, np.full(len(rows), never))]
            for first, second in ((left, following), (previous, left)):
                real = (first >= 0) & (second < sizes[rows])
                ranks = self._ranks(ids[rows, first], ids[rows, np.minimum(second, width)])
                value = np.where(real & (ranks >= 0), ranks * width + first, never)
                changed.append((np.where(first >= 0, first, gone), value))
            for leaf, value in changed:
                at = leaf + width
                tree[rows, at] = value
                while at[0] > 1:
                    at = at >> 1
                    tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])
            rows = rows[tree[rows, 1] != never]
        kept = ids >= 0
        flat = ids[kept].tobytes()
        ends = 4 * np.cumsum(kept.sum(axis=1))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text in order; special token strings are pieces of their own."""
        if not self._special.search(text):
            return SPLIT.findall(text)
        return [
            piece
            for plain, special in self.segments(text)
            for piece in (*SPLIT.findall(plain), *([special] if special else []))
        ]

    def _learn(self, split: list[list[str]]) -> None:
        """Encode the pieces not seen before, short ones together."""
        new = set().union(*split).difference(self._pieces)
        if len(new) + len(self._pieces) > CACHED_PIECES:
            self._pieces = dict(self._special_ids)
            new = set().union(*split).difference(self._pieces)
        by_width: dict[int, list[str]] = {}
        for piece in new:
            by_width.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for bits, group in by_width.items():
            if bits > 5:
                for piece in group:
                    ids = self.merge(piece.encode())
                    self._pieces[piece] = np.array(ids, dtype=np.int32).tobytes()
                continue
            for at in range(0, len(group), 8192):
                some = group[at : at + 8192]
                found = self._merge_many([piece.encode() for piece in some])
                self._pieces.update(zip(some, found, strict=True))

    def segments(self, text: str) -> Iterator[tuple[str, str | None]]:
        """Ordinary text and the special token string after it, in turn."""
        at = 0
        for found in self._special.finditer(text):
            yield text[at : found.start()], found[0]
            at = found.end()
        yield text[at:], None

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts."""
        split = [self.pieces(text) for text in texts]
        self._learn(split)
        ids = self._pieces.__getitem__
        return [np.frombuffer(b"".join(map(ids, pieces)), dtype=np.int32) for pieces in split]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of token ids; bytes that are not valid UTF-8 become U+FFFD."""
        ids = np.asarray(ids, dtype=np.int64)
        if len(ids) and ids.min() < 0:
            raise ValueError("token ids are not negative")
        return b"".join(self._bytes_by_id[ids].tolist()).decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def shared_bpe(tokenizer_json: str) -> ByteBpe:
    """One vocabulary, with its caches, per Python worker."""
    if tokenizer_json not in _loaded:
        _loaded.clear()
        _loaded[tokenizer_json] = ByteBpe(tokenizer_json)
    return _loaded[tokenizer_json]


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text.  It has a fixed size of a few MB and is sent to every worker."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _small_batches(batches, rows: int = 256):
    """Slices of few rows, so that a batch of long texts never has all its results in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _with_field(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in schema if f.name != name] + [T.StructField(name, kind)])


def encode_texts(
    df: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``ids_col``: the token ids of each whole text, without begin or end tokens.

    A null or empty text has no tokens (an empty array).  Every other column is kept; one that
    is already called ``ids_col`` is replaced.  Repeated rows and an empty table need nothing
    special.
    """
    spark = df.sparkSession
    ship_package(spark)
    source = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = _with_field(df.schema, ids_col, T.ArrayType(T.IntegerType()))
    kept = [f.name for f in schema][:-1]
    rest = [c for c in kept if c != text_col]

    def encode(batches):
        bpe = shared_bpe(source.value)
        for batch in _small_batches(batches):
            ids = bpe.encode_batch([t or "" for t in batch.column("_text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            columns = {c: batch.column("_text" if c == text_col else c) for c in kept}
            columns[ids_col] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    given = df.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text_col}`").alias("_text"))
    return spread_for_python(given).mapInArrow(encode, schema)


def decode_tokens(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "decoded"
) -> DataFrame:
    """Add ``text_col``: the text of each row's token ids, special tokens included.

    Null or empty ids give an empty text; an unknown id stops the job.  Every other column is
    kept; one that is already called ``text_col`` is replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    source = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = _with_field(df.schema, text_col, T.StringType())
    kept = [f.name for f in schema][:-1]

    def decode(batches):
        bpe = shared_bpe(source.value)
        for batch in _small_batches(batches):
            texts = [
                bpe.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else ""
                for ids in batch.column(ids_col)
            ]
            columns = {c: batch.column(c) for c in kept}
            columns[text_col] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return df.mapInArrow(decode, schema)
