"""Fill-in-the-middle examples: texts cut in three whose middle moves to the end.

A text is cut between lines, marked and turned inside one byte buffer: the three marks go in at the
cuts, then two neighbouring blocks change places by three reversals.  The same exchange, run on the
result, puts the blocks back, so every example restores its text exactly.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvrelay.config import ship_package, spread_for_python

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ROWS_AT_ONCE = 256


class Marks(NamedTuple):
    """The texts that open an example's prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def encoded(self) -> tuple[bytes, bytes, bytes]:
        """The marks as bytes; raises unless each can be found again among any texts without them."""
        marks = tuple(m.encode() for m in self)
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                overlap = any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b))))
                if not a or overlap or (i != j and a in b):
                    raise ValueError(f"marks must not be empty, overlap or hold each other: {self}")
        return marks


def exchange_blocks(buffer: bytearray, first: int, second: int, end: int) -> None:
    """Swap ``buffer[first:second]`` and ``buffer[second:end]`` in place by three reversals."""
    view = np.frombuffer(buffer, dtype=np.uint8)
    for a, b in ((first, second), (second, end), (first, end)):
        view[a:b] = view[a:b][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; the last line may lack one."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def rotate(text: bytes, low: int, high: int, form: str, marks: tuple[bytes, bytes, bytes]) -> bytes:
    """``text`` with its middle ``low:high`` moved to the end, each part behind its mark."""
    prefix, suffix, middle = marks
    buffer = bytearray(text)
    buffer[high:high] = suffix
    buffer[low:low] = middle
    buffer[0:0] = prefix
    at_middle, at_suffix = len(prefix) + low, len(prefix) + len(middle) + high
    exchange_blocks(buffer, 0 if form == SUFFIX_FIRST else at_middle, at_suffix, len(buffer))
    return bytes(buffer)


def restore(example: bytes, form: str, marks: tuple[bytes, bytes, bytes]) -> bytes:
    """The text that :func:`rotate` made ``example`` of."""
    if form == PLAIN:
        return example
    prefix, suffix, middle = marks
    buffer = bytearray(example)
    at_suffix = buffer.find(suffix)
    other = buffer.find(prefix if form == SUFFIX_FIRST else middle)
    exchange_blocks(buffer, at_suffix, other, len(buffer))
    at_suffix += len(buffer) - other
    del buffer[at_suffix : at_suffix + len(suffix)]
    at_middle = buffer.find(middle)
    del buffer[at_middle : at_middle + len(middle)]
    del buffer[: len(prefix)]
    return bytes(buffer)


def _length(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))


def _example(key: str, text: bytes, seed: int, percent: int, suffix_first_percent: int, marks) -> tuple:
    digest = sha256(f"{seed}:{key}".encode()).digest()
    draws = [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]
    ends = line_ends(text)
    if not text or draws[2] % 100 >= percent or any(m in text for m in marks):
        return len(ends), PLAIN, None, None, text
    low, high = (int(ends[k - 1]) if k else 0 for k in sorted(d % (len(ends) + 1) for d in draws[:2]))
    form = SUFFIX_FIRST if draws[3] % 100 < suffix_first_percent else PREFIX_FIRST
    return (len(ends), form, _length(text[:low]), _length(text[low:high]),
            rotate(text, low, high, form, marks))


def make_examples(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    percent: int = 100,
    suffix_first_percent: int = 50,
    marks: Marks = Marks(),
) -> DataFrame:
    """Per row: id, n_lines, form, prefix_chars, middle_chars, example.

    The id and ``seed`` alone decide the two cuts, whether a text is turned at all (``percent`` of
    them are) and which form it takes: ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix,
    middle).  Empty and null texts and those that hold a mark stay as they are: form ``plain``, with
    null lengths and, for a null text, an empty example.  Rows with equal ids are cut by the same
    draws; a null id draws like an empty one.  Other columns are ignored.
    """
    ship_package(df.sparkSession)
    encoded = marks.encoded()
    id_type = df.select(id_col).schema[0].dataType.simpleString()

    def turn(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = [
                    _example(key, text, seed, percent, suffix_first_percent, encoded)
                    for key, text in zip(part.column(1).to_pylist(), part.column(2).to_pylist())
                ]
                lines, forms, before, inside, texts = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lines, pa.int64()), pa.array(forms, pa.string()),
                     pa.array(before, pa.int64()), pa.array(inside, pa.int64()), pa.array(texts, pa.binary())],
                    names=["id", "n_lines", "form", "prefix_chars", "middle_chars", "example"],
                )

    given = df.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )
    schema = f"id {id_type}, n_lines long, form string, prefix_chars long, middle_chars long, example binary"
    made = spread_for_python(given).mapInArrow(turn, schema)
    return made.withColumn("example", F.col("example").cast("string")).withColumnRenamed("id", id_col)


def restore_texts(
    examples: DataFrame, text_col: str = "example", form_col: str = "form", marks: Marks = Marks()
) -> DataFrame:
    """``examples`` with a column ``restored``: the text that each was made of.

    A null example gives an empty text and a null form counts as ``plain``.
    """
    ship_package(examples.sparkSession)
    encoded = marks.encoded()
    kept = examples.drop("restored")
    given = kept.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
        F.coalesce(form_col, F.lit(PLAIN)).alias("form"),
    )

    def turn_back(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                pairs = zip(part.column(1).to_pylist(), part.column(2).to_pylist())
                texts = [restore(text, form, encoded) for text, form in pairs]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.binary())], names=["row", "restored"]
                )

    row_type = given.schema["row"].dataType.simpleString()
    turned = given.mapInArrow(turn_back, f"row {row_type}, restored binary")
    return turned.select("row.*", F.col("restored").cast("string").alias("restored"))
