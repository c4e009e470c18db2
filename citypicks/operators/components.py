"""Connected components of a table of links, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypicks.plans.inputs import work_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's shared checkpoint folder."""
    root = work_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is its smallest id.

    Alternates two steps until nothing changes: every id's larger neighbours, then
    its smaller ones, move their link to the smallest neighbour.  The number of
    links never grows, rounds grow with the logarithm of a component's width, and
    a hub only meets the minimum of its neighbours, which combines before the
    shuffle.  Loops and repeated links are harmless; no links give no rows.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def smallest(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))

    links = settled(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = settled(large.filter("a <> b").distinct())
        least = smallest(large)
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))))
        links = settled(small.filter("a <> b").distinct())
        after = state(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(links.select("b", "b")).distinct())
