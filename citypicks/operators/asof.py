"""As-of join: attach to every row the latest row of another table at or before it.

Spark has no native as-of join.  A window over one global time order would run
in a single task, so the time line is cut into buckets.  Within a bucket a
running ``last`` over the union of both sides finds the latest right row; the
last right row of all earlier buckets is copied into each bucket, as its first.  A bucket that holds very many left rows is split
into slices: left rows are hashed across the slices and the bucket's right rows,
which are few by comparison, are copied into every slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypicks.operators.sizing import materialize

BUCKET_MICROS = 3_600_000_000
LEFT_ROWS_PER_SLICE = 1_000_000


def asof_latest(left: DataFrame, right: DataFrame, left_time: str, right_time: str, right_order: str,
                carry: Sequence[str], into: str = "match", salt: Sequence[str] | None = None,
                bucket_micros: int = BUCKET_MICROS, rows_per_slice: int = LEFT_ROWS_PER_SLICE,
                once: str | None = None) -> DataFrame:
    """Every left row plus a struct column ``into`` holding ``carry`` columns of
    the right row with the greatest (right_time, right_order) whose
    right_time <= left_time; null when there is none.

    ``salt`` names left columns hashed to spread a crowded bucket over slices
    (default: the left time).  ``once`` names a whole-number left column that is equal in
    exact copies only: one row is kept of them.  Copies share their time and, salted by that
    column, their slice, so they follow each other there and need no sort of their own.
    """
    left_cols = left.columns
    salt_cols = [once] if once else list(salt) if salt else [left_time]

    def bucket(c: str):
        m = F.unix_micros(F.col(c))
        return ((m - F.pmod(m, F.lit(bucket_micros))) / F.lit(bucket_micros)).cast("long")

    payload = F.struct(F.col(right_time).alias("_t"), F.col(right_order).alias("_o"),
                       *[F.col(c) for c in carry])
    lb = left.withColumn("_b", bucket(left_time))
    rb = right.select(bucket(right_time).alias("_b"), F.col(right_time).alias("_t"),
                      F.col(right_order).alias("_o"), payload.alias("_p"))

    left_counts = lb.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    right_last = rb.groupBy("_b").agg(F.max_by("_p", F.struct("_t", "_o")).alias("_last"))
    timeline = left_counts.join(right_last, "_b", "full")
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per hour with left rows: small enough to store, and Spark picks the join by its size.
    buckets = materialize(timeline.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier))
               .where(F.col("_n").isNotNull())
               .select("_b", "_carry",
                       F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_slice))).cast("int").alias("_s_n")))

    lsl = (lb.join(buckets, "_b")
           .withColumn("_s", F.pmod(F.xxhash64(*salt_cols), F.col("_s_n")).cast("int"))
           .select("_b", "_s", F.col(left_time).alias("_t"), F.lit(1).alias("_k"),
                   F.col(once).cast("long").alias("_o") if once else F.lit(None).cast("long").alias("_o"),
                   F.lit(None).cast(rb.schema["_p"].dataType).alias("_p"), F.struct(*[F.col(c) for c in left_cols]).alias("_l")))
    carried = buckets.where(F.col("_carry").isNotNull()).select("_b", F.col("_carry._t").alias("_t"), F.col("_carry._o").alias("_o"),
                                                                F.col("_carry").alias("_p"), "_s_n")
    rsl = (rb.join(buckets.select("_b", "_s_n"), "_b").unionByName(carried)
           .select("_b", F.explode(F.sequence(F.lit(0), F.col("_s_n") - 1)).alias("_s"), "_t",
                   F.lit(0).alias("_k"), "_o", "_p", F.lit(None).cast(lsl.schema["_l"].dataType).alias("_l")))
    in_time = Window.partitionBy("_b", "_s").orderBy("_t", "_k", "_o")
    found = F.last("_p", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = lsl.unionByName(rsl).withColumn("_found", found)
    if once:
        row = F.struct("_t", "_k", "_o")
        out = out.withColumn("_copy", F.lag(row).over(in_time).eqNullSafe(row)).where(~F.col("_copy"))
    return out.where(F.col("_k") == 1).select("_l.*", F.col("_found").dropFields("_t", "_o").alias(into))
