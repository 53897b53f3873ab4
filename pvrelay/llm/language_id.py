"""Language identification by the nearest of several centroids per language.

A text is the vector of its byte n-grams, weighted by TF-IDF and scaled to length one.  Training
clusters each language's vectors into a few centroids, so that one language may hold several kinds
of text.  A text takes the language of the centroid with the largest cosine; one that is far from
all of them, measured against the texts each centroid was made from, is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvrelay.config import ship_package, spread_for_python
from pvrelay.llm.text_bytes import ASCII_LOWER, text_chunks
from pvrelay.llm.training_texts import text_hash, training_texts

BUCKETS = 1 << 12
UNKNOWN = "und"
# Texts with so many different n-grams are judged by their cosine alone.
ENOUGH_GRAMS = 400

# ASCII digits, punctuation and control characters say nothing about a language: all are blanks.
_LETTERS = ASCII_LOWER.copy()
_LETTERS[:128][~np.array([chr(c).isalpha() for c in range(128)])] = 0x20


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids, each one's language and least closeness."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Per text, how often each hashed run of one to three bytes occurs; blanks count as one."""
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for first, last, data, bounds in text_chunks(texts):
        data = _LETTERS[data]
        blank = data == 0x20
        keep = ~(blank & np.roll(blank, 1))
        keep[bounds[:-1]] = True
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        codes = data[keep].astype(np.uint32)
        two = codes[:-1] * np.uint32(257) + codes[1:]
        three = two[:-1] * np.uint32(65_599) + codes[2:]
        for size, grams in ((1, codes), (2, two), (3, three)):
            hashed = ((grams + np.uint32(size)) * np.uint32(2_654_435_761)) >> np.uint32(20)
            for i in range(last - first):
                # The blank after a text ends its last word; no run reaches into the next text.
                own = hashed[bounds[i] : max(bounds[i], bounds[i + 1] - size + 1)]
                out[first + i] += np.bincount(own, minlength=BUCKETS)
    return out


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one, with dampened counts; an empty text stays zero."""
    vectors = np.log1p(counts) * idf
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(norms, 1e-12)


def _closeness(cosines: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cosines made comparable between short and long texts.

    A text with few different n-grams can only reach a small cosine, about in proportion to the
    square root of their number.
    """
    different = np.clip((counts > 0).sum(axis=1, keepdims=True), 1, ENOUGH_GRAMS)
    return cosines * np.sqrt(ENOUGH_GRAMS / different)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids by spherical k-means, started from vectors far from each other."""
    chosen = [0]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = [vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)]
        centroids = np.array([s / max(np.linalg.norm(s), 1e-12) for s in sums])
    return centroids


def has_letter(text: Column) -> Column:
    """Whether a text holds any letter."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 600,
    centroids_per_language: int = 3,
    margin: float = 0.4,
) -> LanguageModel:
    """Learn centroids from labelled texts.

    Document frequencies come from every labelled text.  Clustering uses at most
    ``rows_per_language`` distinct texts of each language, those with the smallest hash;
    only their hashed counts reach the driver.  ``margin`` is the share of a centroid's lowest
    training closeness below which a text counts as foreign to it.  Rows without a language or
    without any letter are left out; without any other row every text will be unknown.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))

    def frequencies(batches):
        total, n = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.column(0).slice(at, 256)
                total += (gram_counts(part) > 0).sum(axis=0)
                n += len(part)
        yield pa.RecordBatch.from_pydict(
            {"gram": pa.array(range(-1, BUCKETS), pa.int32()), "texts": pa.array([n, *total.tolist()])}
        )

    counted = (
        spread_for_python(rows.select("text"))
        .mapInArrow(frequencies, "gram int, texts long")
        .groupBy("gram")
        .agg(F.sum("texts").alias("texts"))
        .collect()  # one row per bucket
    )
    seen = {r.gram: r.texts for r in counted}
    total = seen.get(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([seen.get(g, 0) for g in range(BUCKETS)]))) + 0.1

    def counts(batches):
        for batch in batches:
            packed = [np.minimum(c, 65_535).astype(np.uint16).tobytes() for c in gram_counts(batch.column(1))]
            yield pa.RecordBatch.from_pydict(
                {"lang": batch.column(0), "hash": batch.column(2), "counts": pa.array(packed, pa.binary())}
            )

    labels = rows.select(text_hash().alias("hash"), F.col("lang").alias("label"))
    sample = training_texts(rows, labels, rows_per_language).select("label", "text", "hash")
    packed = sorted(map(tuple, sample.mapInArrow(counts, "lang string, hash long, counts binary").collect()))
    centroids, names, least = [], [], []
    for language, found in groupby(packed, key=lambda row: row[0]):
        grams = np.frombuffer(b"".join(row[2] for row in found), dtype=np.uint16)
        grams = grams.reshape(-1, BUCKETS).astype(np.float32)
        vectors = unit_vectors(grams, idf)
        own = _clusters(vectors, centroids_per_language)
        cosines = vectors @ own.T
        nearest = cosines.argmax(axis=1)
        close = _closeness(cosines, grams)
        centroids.extend(own)
        names.extend([language] * len(own))
        # A low quantile, so that one odd training text does not decide.
        least.extend(
            margin * np.quantile(close[nearest == c, c], 0.01) if (nearest == c).any() else 0.0
            for c in range(len(own))
        )
    return LanguageModel(idf, np.array(centroids).reshape(-1, BUCKETS), names, np.array(least))


def identify_languages(
    df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id, lang_pred, score, rejected``.

    ``score`` is the largest cosine, from 0 to 1.  A text that is null or has no letter gets
    ``und``, score 0, and is rejected; a text too far from every centroid keeps the nearest
    language as its prediction and is rejected.  Ids may repeat or be null; other columns are
    ignored.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    given = df.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), has_letter(F.col(text_col)).alias("letters")
    )
    id_type = given.schema["id"].dataType.simpleString()

    def identify(batches):
        m = shared.value
        table = m.centroids.T.astype(np.float32)
        idf = m.idf.astype(np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                letters = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                if not m.languages:
                    letters[:] = False
                if letters.any():
                    grams = gram_counts(part.column(1))
                    cosines = unit_vectors(grams, idf) @ table
                    nearest = cosines.argmax(axis=1)
                    best = cosines[np.arange(len(nearest)), nearest]
                    known = letters & (_closeness(cosines, grams) >= m.least).any(axis=1)
                    names = [m.languages[c] if ok else UNKNOWN for c, ok in zip(nearest, letters, strict=True)]
                else:
                    best, known, names = np.zeros(len(letters)), letters, [UNKNOWN] * len(letters)
                score = np.where(letters, np.clip(best, 0, 1), 0.0).astype(np.float64)
                yield pa.RecordBatch.from_pydict(
                    {"id": part.column(0), "lang_pred": pa.array(names), "score": score, "rejected": ~known}
                )

    schema = f"id {id_type}, lang_pred string, score double, rejected boolean"
    return spread_for_python(given).mapInArrow(identify, schema).withColumnRenamed("id", id_col)
