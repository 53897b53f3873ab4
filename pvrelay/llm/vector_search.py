"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are scaled by the longest one and get one more component that makes all of them unit
length, so the largest inner product becomes the smallest distance.  Each table hashes a vector by
random projections cut into slots.  A query visits its own bucket and those reached by moving to
neighbouring slots, the likeliest moves first, judged by how near its projections lie to the slot
borders.  The vectors met in any table are then ranked by their exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvrelay.config import ship_package, spread_for_python, written_copy

# Vectors of one bucket that a task compares at once, and queries likewise.
BLOCK_ROWS = 8192


@dataclass(frozen=True)
class HashTables:
    """Random projections and offsets of all tables, in slot widths, and the longest norm."""

    directions: np.ndarray  # tables x projections x (dimensions + 1)
    offsets: np.ndarray
    longest: float

    def projections(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Slot coordinates, tables x vectors x projections."""
        scaled = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) if query else self.longest)
        rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled**2).sum(axis=1)))
        unit = np.column_stack([scaled, np.zeros(len(scaled)) if query else rest])
        return np.einsum("nd,tpd->tnp", unit, self.directions) + self.offsets[:, None, :]


def fit_tables(
    dimensions: int, rows: int, longest: float, spacing: float, tables: int, bucket_rows: int, seed: int = 7
) -> HashTables:
    """Tables whose buckets hold about ``bucket_rows`` of ``rows`` vectors.

    ``spacing`` is a typical distance between near neighbours; a slot is four times as wide.
    """
    count = max(1, int(np.ceil(np.log2(max(rows / bucket_rows, 1)))))
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((tables, count, dimensions + 1)) / (4 * max(spacing, 1e-6))
    return HashTables(directions, rng.random((tables, count)), longest)


def probe_order(fraction: np.ndarray, probes: int) -> list[tuple[int, ...]]:
    """Moves (signed projection numbers) for one query in order of expected success.

    ``fraction`` is where each projection lies in its slot; a move costs the square of the
    distance to the border it crosses.
    """
    costs = sorted(
        [(f * f, -(i + 1)) for i, f in enumerate(fraction)]
        + [((1 - f) ** 2, i + 1) for i, f in enumerate(fraction)]
    )[: 2 + probes.bit_length() * 2]
    moves = [(0.0, ())]
    for size in (1, 2, 3):
        for some in combinations(costs, size):
            if len({abs(m) for _, m in some}) == size:
                moves.append((sum(c for c, _ in some), tuple(m for _, m in some)))
    return [m for _, m in sorted(moves)[:probes]]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _bucket(slots: np.ndarray) -> list[str]:
    return [",".join(map(str, s)) for s in slots.astype(np.int64).tolist()]


def nearest_by_inner_product(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_every: int = 20,
    k: int = 20,
    tables: int = 12,
    probes: int = 24,
    bucket_rows: int = 400,
    sample_rows: int = 2000,
) -> DataFrame:
    """The ``k`` best vectors found for each query: ``query_id, rank, <id>, score``.

    Queries are the rows whose id is a multiple of ``query_every``; every other row is a
    candidate.  Ranked by inner product in double precision, ties by smaller id.  Vectors that are
    null, all zero, or hold a null or non-finite component take no part, nor do rows without an
    id or with a length other than the commonest.  A repeated id counts as separate vectors but is
    never returned for itself.  Slot widths are fitted on at most ``sample_rows`` vectors; all are
    indexed.  Other columns are ignored.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    ship_package(spark)
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(v, lambda x: x != 0)
    rows = df.select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("v")).filter(
        F.col("id").isNotNull() & v.isNotNull() & finite & some
    )
    result = f"query_id long, rank int, {id_col} long, score double"
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], result)
    rows = written_copy(rows.filter(F.size("v") == sizes["size"]), "vector-search")

    # Of equal vectors only the k + 1 with the smallest ids can be among the k nearest.
    equal = Window.partitionBy("v").orderBy("id")
    kept = rows.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1)
    kept = written_copy(kept.select("id", "v"), "vector-search")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    total, longest = kept.agg(F.count("*"), F.max(norm)).first()
    sample = kept.orderBy(F.xxhash64("id")).limit(sample_rows).collect()
    points = np.array([r.v for r in sample]) / longest
    near = np.sqrt(np.maximum(0, 2 - 2 * np.sort(points @ points.T, axis=1)[:, -min(10, len(points))]))
    hashes = fit_tables(sizes["size"], total, longest, float(np.median(near)), tables, bucket_rows)
    shared = spark.sparkContext.broadcast(hashes)

    def index(batches):
        for batch in batches:
            if batch.num_rows:
                slots = np.floor(shared.value.projections(_matrix(batch.column(1)), query=False))
                for t in range(len(slots)):
                    yield pa.RecordBatch.from_pydict(
                        {"t": np.full(batch.num_rows, t, np.int32), "bucket": _bucket(slots[t]), "id": batch.column(0), "v": batch.column(1)}
                    )

    def visit(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            spots = shared.value.projections(_matrix(batch.column(1)), query=True)
            for t, own in enumerate(spots):
                base = np.floor(own)
                row, slots = [], []
                for i in range(len(own)):
                    for move in probe_order(own[i] - base[i], probes):
                        slot = base[i].copy()
                        for m in move:
                            slot[abs(m) - 1] += 1 if m > 0 else -1
                        row.append(i)
                        slots.append(slot)
                at = pa.array(row)
                yield pa.RecordBatch.from_pydict(
                    {"t": np.full(len(row), t, np.int32), "bucket": _bucket(np.array(slots)), "id": batch.column(0).take(at), "v": batch.column(1).take(at)}
                )

    shape = "t int, bucket string, id long, v array<double>"
    indexed = spread_for_python(kept).mapInArrow(index, shape)
    queries = spread_for_python(rows.filter(F.col("id") % query_every == 0)).mapInArrow(visit, shape)

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("t", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    # Split large buckets: each block of vectors meets each block of queries once.
    counts = written_copy(blocks(indexed, "vs").join(blocks(queries, "qs"), ["t", "bucket"]), "vector-search")
    def spread(name: str):
        return F.pmod(F.xxhash64("id"), F.col(name))

    left = queries.join(counts, ["t", "bucket"]).select(
        "t", "bucket", "id", "v", spread("qs").alias("q"), F.explode(F.sequence(F.lit(0), F.col("vs") - 1)).alias("b")
    )
    right = indexed.join(counts, ["t", "bucket"]).select(
        "t", "bucket", "id", "v", F.explode(F.sequence(F.lit(0), F.col("qs") - 1)).alias("q"), spread("vs").alias("b")
    )

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values("id")
            ids, matrix = held["id"].to_numpy(), np.stack(held["v"].to_numpy())
            for at in range(0, len(asked), 512):
                part = asked[at : at + 512]
                own = part["id"].to_numpy()
                queries = np.stack(part["v"].to_numpy())
                scores = queries @ matrix.T
                scores[own[:, None] == ids[None, :]] = -np.inf
                for name, query, row in zip(own, queries, scores, strict=True):
                    # The last bits of a matrix product depend on its shape: rank by sums of one fixed order.
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    slack = 1e-9 * np.linalg.norm(query) * longest
                    near = np.flatnonzero((row >= least - slack) & (row > -np.inf))
                    exact = (matrix[near] * query).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    out.append(pd.DataFrame({"query_id": name, "id": ids[near][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["t", "bucket", "q", "b"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        compare, "query_id long, id long, score double"
    )
    found = written_copy(found.groupBy("query_id", "id").agg(F.max("score").alias("score")), "vector-search")

    # A query whose buckets held too little is compared with every vector instead.
    asked = rows.filter(F.col("id") % query_every == 0).select(F.col("id").alias("query_id")).distinct()
    enough = found.groupBy("query_id").count().filter(F.col("count") >= min(k, total - 1)).select("query_id")
    short = asked.join(enough, "query_id", "left_anti").join(rows.withColumnRenamed("id", "query_id"), "query_id")
    lonely = written_copy(short.select("query_id", "v").withColumn("part", F.floor(F.xxhash64("query_id") % 1000)), "vector-search")
    for part in [r.part for r in lonely.select("part").distinct().collect()]:
        held = spark.sparkContext.broadcast(
            [(r.query_id, np.array(r.v)) for r in lonely.filter(F.col("part") == part).collect()]
        )

        def scan(batches, held=held):
            for batch in batches:
                if batch.num_rows:
                    frame = pd.DataFrame({"id": batch.column(0).to_numpy(), "v": list(_matrix(batch.column(1)))})
                    asked = pd.DataFrame(held.value, columns=["id", "v"])
                    yield pa.RecordBatch.from_pandas(compare(asked, frame).astype({"query_id": "int64", "id": "int64", "score": "float64"}), preserve_index=False)

        found = found.unionByName(kept.mapInArrow(scan, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
    )
