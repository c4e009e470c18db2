"""Nearest-neighbour join on the sphere.

Coordinates become points in a cube of cells, where neither the poles nor the 180th
meridian are special.  Cells of the searched points are halved along each side until each
holds a few, which gives a tree that is deep only where points are dense.  Rows that look for
their nearest point start together from the whole cube.  A cell of rows keeps the cells of points
that can hold the nearest one to any place in it, and both are split further until only leaves
remain.  So cells of rows are as small as the leaves around them, each keeps a few leaves
however uneven the map is, and the work follows the number of rows and points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypicks.functions import columns as C
from citypicks.operators.sizing import materialize, materialize_result, temporary_tables

LEVELS = 21  # each halves the sides of a cell; at the last one they measure 6 metres
FEW = 8  # points that a cell may hold without being split
SPOT = ["lat", "lon"]


def _cell(lat: str, lon: str) -> Column:
    """The smallest cell around coordinates: three whole numbers, one for each axis, in one."""
    a, b = F.radians(lat), F.radians(lon)
    x, y, z = (F.least(F.floor((v + 1) * (1 << (LEVELS - 1))), F.lit((1 << LEVELS) - 1)) for v in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)))
    return F.shiftleft(x, 2 * LEVELS).bitwiseOR(F.shiftleft(y, LEVELS)).bitwiseOR(z)


def _wider(cell: str, levels: int) -> Column:
    """The cell that holds ``cell``, so many levels up."""
    kept = (1 << (LEVELS - levels)) - 1
    return F.shiftright(cell, levels).bitwiseAND(F.lit(kept << 2 * LEVELS | kept << LEVELS | kept))


def _at_levels(levels: range) -> Column:
    """Rows (level, cell) for the cells around ``_cell``."""
    return F.inline(F.array(*[F.struct(F.lit(k).alias("level"), _wider("_cell", LEVELS - k).alias("cell")) for k in levels]))


def _distances(search: str, at: int, cell: str, level: str) -> tuple[Column, Column]:
    """Least and greatest distance between points of a search cell at level ``at`` and of another cell, in sides of the smallest cells."""
    own, side = float(1 << (LEVELS - at)), F.pow(F.lit(2.0), LEVELS - F.col(level))
    least, greatest = F.lit(0.0), F.lit(0.0)
    for k in range(3):
        i, j = (F.shiftright(c, k * LEVELS).bitwiseAND(F.lit((1 << LEVELS) - 1)) for c in (search, cell))
        after, before = j * side - (i + 1) * own, i * own - (j + 1) * side
        least += F.pow(F.greatest(F.lit(0.0), after, before), F.lit(2.0))
        greatest += F.pow(F.greatest(after + side + own, before + side + own), F.lit(2.0))
    return F.sqrt(least), F.sqrt(greatest)


def _tree(spots: DataFrame) -> DataFrame:
    """(level, cell, parent, leaf): the cells of a tree over ``spots``, of which those with more than FEW are split."""
    counts = materialize(spots.select(_at_levels(range(LEVELS + 1))).groupBy("level", "cell").agg(F.count(F.lit(1)).alias("n")))
    leaf = (F.col("n") <= FEW) | (F.col("level") == LEVELS)
    split = counts.filter(~leaf).select((F.col("level") + 1).alias("level"), F.col("cell").alias("parent"))
    nodes = counts.select("level", "cell", _wider("cell", 1).alias("parent"), leaf.alias("leaf"))
    return nodes.join(split, ["level", "parent"], "left_semi").unionByName(nodes.filter("level = 0")).select("level", "cell", "parent", "leaf")


def _start(tree: DataFrame) -> tuple[range, list[tuple[int, int, bool]]]:
    """The levels to search, from the deepest one at which at most FEW cells hold all points, and these cells (level, cell, leaf)."""
    sizes = {(r.level, r.leaf): r["count"] for r in tree.groupBy("level", "leaf").count().collect()}
    last = max((level for level, _ in sizes), default=0)
    first, above = 0, 0
    for level in range(last + 1):
        leaves, split = sizes.get((level, True), 0), sizes.get((level, False), 0)
        if above + leaves + split > FEW:
            break
        first, above = level, above + leaves
    cells = tree.filter((F.col("level") == first) | F.col("leaf") & (F.col("level") < first)).select("level", "cell", "leaf").collect()
    return range(first, last + 1), [tuple(c) for c in cells] or [(0, 0, True)]


def _leaves_to_search(spots: DataFrame, tree: DataFrame) -> tuple[DataFrame, range]:
    """(at, search, level, cell): the leaves that can hold the point nearest to a spot in the cell ``search`` of level ``at``.

    Every spot lies in one such search cell.  Also returns the levels that these can have.
    """
    levels, start = _start(tree)
    cells = materialize(spots.select(_at_levels(levels)).distinct())
    found = cells.filter(F.col("level") == levels[0]).select(F.col("cell").alias("search"), F.lit(float("inf")).alias("reach"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("level"), F.lit(cell).cast("long").alias("cell"), F.lit(leaf).alias("leaf")) for k, cell, leaf in start])))
    ended, together = [], Window.partitionBy("search")
    for at in levels:
        least, greatest = _distances("search", at, "cell", "level")
        # What was in reach of the wider cell bounds the rows before they are shuffled.
        found = materialize(found.withColumn("_least", least).filter("_least <= reach + 0.01")
                            .withColumn("reach", F.min(greatest).over(together)).filter("_least <= reach + 0.01")
                            .withColumn("open", F.max(~F.col("leaf")).over(together)).drop("_least"))
        ended.append(found.filter("not open").select(F.lit(at).alias("at"), "search", "level", "cell"))
        wide = found.filter("open").drop("open")
        if at == levels[-1] or wide.isEmpty():
            break
        inner = tree.filter(F.col("level") == at + 1).select("level", "parent", "cell", "leaf")
        split = wide.filter("not leaf").select("search", "reach", F.col("cell").alias("parent")).join(inner, "parent").drop("parent")
        deeper = cells.filter(F.col("level") == at + 1).select(F.col("cell").alias("_inner"), _wider("cell", 1).alias("search"))
        found = wide.filter("leaf").unionByName(split).join(deeper, "search").drop("search").withColumnRenamed("_inner", "search")
    return reduce(DataFrame.unionByName, ended), range(levels[0], at + 1)


def nearest(rows: DataFrame, points: DataFrame, into: str = "nearest", distance: str = "distance_m") -> DataFrame:
    """``rows`` (lat, lon, ...) with the row of ``points`` (lat, lon, ...) nearest to each, as a struct, and its distance in metres.

    Among points at the same coordinates the first by their other columns wins.  Rows and points
    off the map are left out; without points there are no rows.  ``rows`` must be distinct.
    """
    others = [c for c in points.columns if c not in SPOT]
    with temporary_tables(rows.sparkSession):
        points = points.filter(C.on_map(*SPOT)).groupBy(*SPOT).agg(F.min(F.struct(*others, *SPOT)).alias(into))
        # Stored, so that the numbers stay the same wherever they are used.
        points = materialize(points.withColumn("_point", F.monotonically_increasing_id()))
        rows = materialize(rows.filter(C.on_map(*SPOT)))
        placed = points.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "_point", _cell(*SPOT).alias("_cell"))
        spots = materialize(rows.select(*SPOT).distinct().withColumn("_cell", _cell(*SPOT)))
        tree = materialize(_tree(placed))

        search, levels = _leaves_to_search(spots, tree)
        leaves = placed.select("_lat", "_lon", "_point", _at_levels(range(LEVELS + 1))).join(
            tree.filter("leaf").select("level", "cell"), ["level", "cell"])
        near = search.join(leaves, ["level", "cell"]).drop("level", "cell")
        metres = C.great_circle_m(*SPOT, "_lat", "_lon")
        best = (spots.select(*SPOT, _at_levels(levels)).withColumnsRenamed({"level": "at", "cell": "search"}).join(near, ["at", "search"])
                .groupBy("at", "search", *SPOT).agg(F.min_by("_point", metres).alias("_point"), F.min(metres).alias(distance)))
        return materialize_result(rows.join(best, SPOT).join(points.select("_point", into), "_point").select(*rows.columns, into, distance))
