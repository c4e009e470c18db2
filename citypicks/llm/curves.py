"""Nearest neighbours by inner product through shifted space-filling curves.

Vectors are projected to a few dimensions, shifted and put in the order of a Hilbert
curve, several times with other projections and shifts.  A query looks at the stretch
of each curve around its own place; the finds of all curves merge and are ranked by
the exact inner product.  How far it looks along a curve is measured: a sample of
queries is compared with all vectors, and the stretch is the shortest that holds
enough of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypicks.operators.components import settled
from citypicks.llm.vectors import matrix, usable

CURVES, DIMENSIONS, BITS = 4, 4, 12
# Queries the stretch is measured on, and the share of their true neighbours it has to hold.
MEASURED_QUERIES, TARGET_RECALL = 256, 0.95
# A curve is cut into between MIN_BLOCKS and MAX_BLOCKS stretches of about BLOCK_ROWS rows; one task compares PART_ROWS at most.
MIN_BLOCKS, MAX_BLOCKS, BLOCK_ROWS, PART_ROWS = 32, 1024, 8192, 8192


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of integer points (rows, each coordinate of ``bits`` bits) along the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    x[1:] = np.bitwise_xor.accumulate(x, axis=0)[1:]
    flips = np.zeros_like(x[0])
    for bit in range(1, bits):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


class Curves:
    """The places of vectors on all curves.  Coordinates beyond a projection's usual range count as its ends."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        self.axes = [np.linalg.qr(rng.normal(size=(dim, min(dim, DIMENSIONS))))[0] for _ in range(CURVES)]
        self.shifts = [rng.random(a.shape[1]) for a in self.axes]
        spread = [sample @ a for a in self.axes]
        self.low = [y.min(0) for y in spread]
        self.width = [np.maximum(np.ptp(y, 0), 1e-12) for y in spread]

    def keys(self, x: np.ndarray) -> list[np.ndarray]:
        out = []
        for axes, shift, low, width in zip(self.axes, self.shifts, self.low, self.width):
            y = (np.clip((x @ axes - low) / width, 0, 1) + shift) / 2
            out.append(hilbert_keys((y * ((1 << BITS) - 1)).astype(np.int64), BITS))
        return out


def best(scores: np.ndarray, x: np.ndarray, y: np.ndarray, left: np.ndarray, right: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: its row, the k best other candidates (ties to smaller ids) and their exact scores."""
    scores = np.where(left[:, None] == right, -np.inf, scores)
    for i, row in enumerate(scores):
        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if np.isfinite(least) else np.flatnonzero(row > -np.inf)
        exact = np.einsum("ij,ij->i", np.broadcast_to(x[i], (len(near), x.shape[1])), y[near])
        order = np.lexsort((right[near], -exact))[:k]
        yield i, near[order], exact[order]


def _true_neighbours(ids: np.ndarray, queries: np.ndarray, curves: Curves, dim: int, k: int):
    """Each batch's best candidates of every measured query, with their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, found = matrix(batch.column("embedding"), dim), []
                own = batch.column("vec_id").to_numpy()
                places = np.stack(curves.keys(x), 1)
                for i, near, score in best(queries @ x.T, queries, x, ids, own, k):
                    found += zip([int(ids[i])] * len(near), own[near].tolist(), score.tolist(), places[near].tolist())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    list(zip(*found)) or [[]] * 4, [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())])], names=["query_id", "vec_id", "score", "places"])
    return run


def _places(curves: Curves, dim: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for c, keys in enumerate(curves.keys(matrix(batch.column("embedding"), dim))):
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(keys), c, np.int32)), pa.array(keys)],
                                                     names=[*batch.schema.names, "curve", "place"])
    return run


def _rank_block(dim: int, k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and rows.num_rows:
            y, right = matrix(rows["embedding"], dim), rows["vec_id"].to_numpy()
            for part in range(0, queries.num_rows, 512):
                own = queries.slice(part, 512)
                x, left = matrix(own["embedding"], dim), own["vec_id"].to_numpy()
                for i, near, score in best(x @ y.T, x, y, left, right, k):
                    out += zip([int(left[i])] * len(near), right[near].tolist(), score.tolist())
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 3, [pa.int64(), pa.int64(), pa.float64()])], names=["query_id", "vec_id", "score"])
    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k rows of ``vectors`` nearest to each row of ``queries``.

    Both are (vec_id, embedding); nearness is the largest inner product in double
    precision, ties go to the smaller vec_id, and a query never finds its own vec_id.
    Vectors that are null, zero or hold null or non-finite components take no part;
    shorter ones are filled up with zeros.  Fewer than k other vectors give fewer rows.
    Where vectors have no structure, a stretch that holds the target share of true
    neighbours covers much of the curve, and the work grows accordingly.
    """
    rows, count, dim = usable(vectors.select("vec_id", "embedding"))
    asked = usable(queries.select("vec_id", "embedding"))[0]
    asked = asked.withColumn("embedding", F.slice(F.concat("embedding", F.array_repeat(F.lit(0).cast(asked.schema["embedding"].dataType.elementType), dim)), 1, dim))
    sample = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES).toArrow()
    if not sample.num_rows or not count:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    points, ids = matrix(sample["embedding"], dim), sample["vec_id"].to_numpy()
    curves = Curves(points)
    placed = settled(rows.mapInArrow(_places(curves, dim), rows.schema.simpleString()[7:-1] + ",curve:int,place:long"))

    blocks = min(MAX_BLOCKS, max(MIN_BLOCKS, count // BLOCK_ROWS))
    cuts = dict(placed.groupBy("curve").agg(F.percentile_approx("place", [i / blocks for i in range(1, blocks)], 20 * blocks)).toLocalIterator())
    true = _top(rows.mapInArrow(_true_neighbours(ids, points, curves, dim, k), "query_id long, vec_id long, score double, places array<long>"), k)
    at = {q: [int(np.searchsorted(cuts[c], key)) for c, key in enumerate(keys)] for q, keys in zip(ids.tolist(), np.stack(curves.keys(points), 1).tolist())}
    apart = sorted(min(abs(int(np.searchsorted(cuts[c], p)) - at[r.query_id][c]) for c, p in enumerate(r.places)) for r in true.toLocalIterator())
    reach = apart[min(len(apart) - 1, int(TARGET_RECALL * len(apart)))] if apart else 0

    cut = F.create_map(*[x for c, own in cuts.items() for x in (F.lit(c), F.lit([int(v) for v in own]))])
    block = F.size(F.filter(cut[F.col("curve")], lambda v: v < F.col("place")))
    placed = placed.withColumn("block", block)
    parts = {(r.curve, r.block): -(-r.n // PART_ROWS) for r in placed.groupBy("curve", "block").agg(F.count("*").alias("n")).toLocalIterator()}
    crowd = F.create_map(*[x for (c, b), n in parts.items() for x in (F.lit(c * MAX_BLOCKS + b), F.lit(n))])
    shares = lambda: F.coalesce(crowd[F.col("curve") * MAX_BLOCKS + F.col("block")], F.lit(0))
    keys = ["curve", "block", "part"]
    held = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), shares()).cast("int"))
    looking = (asked.mapInArrow(_places(curves, dim), asked.schema.simpleString()[7:-1] + ",curve:int,place:long").withColumn("own", block)
               .withColumn("block", F.explode(F.sequence(F.greatest(F.lit(0), F.col("own") - reach), F.least(F.lit(blocks - 1), F.col("own") + reach))))
               .withColumn("part", F.explode(F.filter(F.sequence(F.lit(0), shares()), lambda p: p < shares()))))
    found = (looking.select(*keys, "vec_id", "embedding").groupBy(*keys).cogroup(held.select(*[F.col(c).alias(c) for c in [*keys, "vec_id", "embedding"]]).groupBy(*keys))
             .applyInArrow(_rank_block(dim, k), "query_id long, vec_id long, score double"))
    return _top(found.distinct(), k).select("query_id", "rank", "vec_id", "score")
