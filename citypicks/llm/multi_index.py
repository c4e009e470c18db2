"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves.  Each half has a codebook of
its own, and the pairs of nearest codewords form a grid of cells.  A vector looks for
duplicates in the cells nearest to it, in the order of the least distance at which
they can hold a vector, and stops when that distance proves that no later cell can hold one.
So every pair above the similarity is found.  Cells are large, and each two of them meet
once, so a vector is sent to few places.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypicks.operators.components import connected_components, settled
from citypicks.llm.vectors import matrix, usable
from citypicks.operators.sizing import materialize, temporary_tables

# Vectors the codebooks are fitted on; all vectors are indexed.
FITTED_VECTORS = 8192
# Rows of a label that a cell should hold.  Comparing them costs less than sending vectors to many small cells.
CELL_ROWS = 4096
# The most rows of one side that meet in a group, and that are compared at once.
BLOCK_ROWS, TILE_ROWS = 4096, 1024


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of the points."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T)


def cell_bounds(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and the least squared distance to any point that lies nearest to each centre."""
    d = _distances(points, centres)
    nearest = d.argmin(1)
    apart = np.sqrt(_distances(centres, centres))[nearest]
    beyond = np.where(apart > 1e-9, (d - d[np.arange(len(d)), nearest][:, None]) / (2 * np.maximum(apart, 1e-9)), 0)
    return nearest, np.maximum(0, beyond - 1e-6) ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Multi-sequence traversal: cells in the order of first[i] + second[j], up to ``reach``."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    x, y = first[a].tolist(), second[b].tolist()
    queue = [(x[0] + y[0], 0, 0)]
    while queue:
        bound, i, j = heapq.heappop(queue)
        if bound > reach:
            return
        yield int(a[i]), int(b[j])
        if j + 1 < len(y):
            heapq.heappush(queue, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(queue, (x[i + 1] + y[0], i + 1, 0))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _visits(books: tuple[np.ndarray, np.ndarray], dim: int, reach: float):
    """Every vector with its own cell (home) and the cells it has to look into, of each two cells only the later one."""
    half = books[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, TILE_ROWS) for whole in batches for k in range(0, whole.num_rows, TILE_ROWS)):
            x = _unit(matrix(batch.column("embedding"), dim))
            (home1, near1), (home2, near2) = cell_bounds(x[:, :half], books[0]), cell_bounds(x[:, half:], books[1])
            homes, cells = (home1 * len(books[1]) + home2).tolist(), []
            for k, home in enumerate(homes):
                found = (i * len(books[1]) + j for i, j in nearest_cells(near1[k], near2[k], reach))
                cells.append([c for c in found if c >= home])
            out = batch.select(["vec_id", "label", "copies", "embedding"])
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(homes, pa.int32()), pa.array(cells, pa.list_(pa.int32()))],
                                             names=["vec_id", "label", "copies", "embedding", "home", "cells"])
    return run


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (id, smaller id) that join what a block's link matrix joins, at most one for each id."""
    a, b = left.copy(), right.copy()
    rows, cols = np.nonzero(linked)
    while True:
        x, y = a.copy(), b.copy()
        np.minimum.at(a, rows, b[cols])
        np.minimum.at(b, cols, a[rows])
        if (a == x).all() and (b == y).all():
            break
    yield from ((i, r) for ids, roots in ((left, a), (right, b)) for i, r in zip(ids.tolist(), roots.tolist()) if i != r)


def _compare(dim: int, similarity: float):
    """Links between the visitors and the residents of a cell, tile by tile."""
    def run(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        out = {"vec_id": [], "n": [], "root": []}

        def count(ids: np.ndarray, counts: np.ndarray) -> None:
            some = np.flatnonzero(counts)
            out["vec_id"] += ids[some].tolist()
            out["n"] += counts[some].tolist()
            out["root"] += [None] * len(some)

        def side(table: pa.Table) -> list[tuple]:
            parts = [table.slice(k, TILE_ROWS) for k in range(0, table.num_rows, TILE_ROWS)]
            return [(p["vec_id"].to_numpy(), p["copies"].to_numpy(), p["away"].to_numpy(), _unit(matrix(p["embedding"], dim))) for p in parts]

        residents = side(residents)
        for left, copies, away, x in side(visitors):
            for right, others, _, y in residents:
                cosine = x @ y.T
                linked = cosine >= similarity - 1e-9
                if not linked.any():
                    continue
                i, j = np.nonzero(linked & (cosine < similarity + 1e-9))
                linked[i, j] = np.einsum("ij,ij->i", x[i], y[j]) >= similarity
                linked &= left[:, None] != right
                count(left, linked @ others)
                # Vectors of one cell visit each other; those of two cells meet only here.
                count(right, (copies * away) @ linked)
                for i, r in _forest(linked, left, right):
                    out["vec_id"].append(i)
                    out["n"].append(0)
                    out["root"].append(r)
        return pa.table(out, schema=pa.schema([("vec_id", pa.int64()), ("n", pa.int64()), ("root", pa.int64())]))
    return run


def duplicate_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors link when their labels are equal and not null and their cosine in
    double precision is at least ``similarity``.  n_links counts the other vectors
    linked directly, component_id is the smallest vec_id reachable by links, kept marks
    the vectors with that id.  Vectors that are null, zero or hold null or non-finite
    components link with nothing; shorter ones are filled up with zeros.  Equal vectors
    are compared once for all of them.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    kept, rows, dim = usable(vectors.filter("label is not null"))
    same = ["label", "embedding"]
    classes = settled(kept.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).select("embedding").toArrow()
    links = classes.select("vec_id", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("root")).limit(0)
    if sample.num_rows:
        points, half = _unit(matrix(sample["embedding"], dim)), (dim + 1) // 2
        # Cells hold one label each, so they are sized for the label of a typical vector.
        n = F.col("count").cast("double")
        typical = classes.groupBy("label").count().agg(F.sum(n * n) / F.sum(n)).first()[0]
        size = min(64, max(1, round((typical / CELL_ROWS) ** 0.5)))
        books = fit_codebook(points[:, :half], size), fit_codebook(points[:, half:], size)
        visits = settled(classes.select("vec_id", "label", "copies", "embedding").mapInArrow(
            _visits(books, dim, 2 - 2 * similarity + 1e-6),
            classes.select("vec_id", "label", "copies", "embedding").schema.simpleString()[7:-1] + ",home:int,cells:array<int>"))
        with temporary_tables(vectors.sparkSession):
            # Crowded cells are compared block by block: both sides are dealt into blocks, and each block of one meets all of the other.
            crowd = materialize(visits.select("label", "home", F.explode("cells").alias("cell")).groupBy("label", "cell").agg(
                F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK_ROWS).cast("int").alias("homes"),
                F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("guests")).filter("homes > 0"))
            own = F.pmod(F.xxhash64("vec_id"), F.col("homes")).cast("int"), F.pmod(F.xxhash64("vec_id"), F.col("guests")).cast("int")
            keys, columns = ["label", "cell", "g", "h"], ["vec_id", "copies", "away", "embedding"]
            guests = (visits.withColumn("cell", F.explode("cells")).withColumn("away", (F.col("home") != F.col("cell")).cast("long"))
                      .join(crowd, ["label", "cell"]).withColumn("g", own[1]).withColumn("h", F.explode(F.sequence(F.lit(0), F.col("homes") - 1))))
            homes = (visits.withColumn("cell", F.col("home")).withColumn("away", F.lit(0).cast("long"))
                     .join(crowd, ["label", "cell"]).withColumn("h", own[0]).withColumn("g", F.explode(F.sequence(F.lit(0), F.col("guests") - 1))))
            links = settled(guests.select(*keys, *columns).groupBy(*keys).cogroup(homes.select(*[F.col(c).alias(c) for c in keys + columns]).groupBy(*keys))
                            .applyInArrow(_compare(dim, similarity), "vec_id long, n long, root long"))
    roots = connected_components(links.filter("root is not null").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    per_class = (classes.join(links.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left")
                 .join(roots.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                 .select(*same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    found = kept.join(per_class, same).select("vec_id", "n_links", "component_id")
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    return (every.join(found.dropDuplicates(["vec_id"]), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
