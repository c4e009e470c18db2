"""An order of documents in which every source keeps to its target weight all along.

Each source's documents form blocks of about equal text volume.  Like tasks on one
processor, its i-th block may start once the source's weight entitles it to i blocks and is
due before it is entitled to one more; of the blocks that may start, the one due first goes next.
After any number of blocks, each source has had its share to less than one block.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHERS = "(others)"
BUCKET_ROWS = 50_000
# A run is cut into about this many blocks, whatever its volume; each source may add one that isn't full.
BLOCKS = 16_384


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) for the given number of ``blocks`` of each source, slots rising."""
    total = sum(weights.values())
    whole = {s: max(1, round(w / total * 2**53)) for s, w in weights.items()}  # whole numbers keep times exact
    period, slot, order = sum(whole.values()), 0, []
    waiting, ready = [(0, s, 0) for s, n in sorted(blocks.items()) if n], []
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // whole[source]), source, block))
        _, source, block = heapq.heappop(ready)
        order.append((source, block, slot))
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * period // whole[source], source, block + 1))
        slot += 1
    return order


def balanced_weights(docs: DataFrame, power: float = 0.5) -> dict[str, float]:
    """Target weights that favour small sources: each one's text volume to a power below 1."""
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("s")).agg(F.sum(_volume()).alias("n"))
    return {r.s: float(r.n) ** power for r in sizes.collect()}


def _volume():
    return F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1


def mix_sources(docs: DataFrame, weights: dict[str, float], blocks: int = BLOCKS) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with mixed_source, slot and place: sorted by
    slot and place, they are in the mixed order.

    All texts together make about ``blocks`` blocks, so the schedule's length doesn't depend on their volume.
    Within a source the order is random but repeatable.  Sources without a weight share
    that of OTHERS, or the smallest weight if it has none; a null source reads as ''.  When a
    source runs out, its slots stay unused and the others keep their proportions.
    Every row stays, rows with equal doc_id too; no rows give no rows.
    """
    columns = docs.drop("mixed_source", "slot", "place").columns
    weights = {s: w for s, w in weights.items() if w > 0} or {OTHERS: 1.0}
    named = F.coalesce("source", F.lit(""))
    volumes, n_rows, others = {}, 0, False
    for r in docs.groupBy(named.alias("s")).agg(F.sum(_volume()).alias("volume"), F.count("*").alias("n")).toLocalIterator():
        source = r.s if r.s in weights else OTHERS
        volumes[source], n_rows, others = volumes.get(source, 0) + r.volume, n_rows + r.n, others or r.s not in weights
    if others:
        weights.setdefault(OTHERS, min(weights.values()))
    block_chars = max(1, -(-sum(volumes.values()) // blocks))
    order = schedule(weights, {s: -(-v // block_chars) for s, v in volumes.items()})
    table = [pa.array(c, t) for c, t in zip(list(zip(*order)) or [[]] * 3, [pa.string(), pa.int64(), pa.int64()])]
    slots = docs.sparkSession.createDataFrame(pa.table(table, names=["mixed_source", "_block", "slot"]))

    ticket = F.xxhash64("doc_id", F.lit(17))
    buckets = max(1, n_rows // BUCKET_ROWS)
    mixed_source = F.when(named.isin(*weights), named).otherwise(OTHERS) if others else named
    rows = (docs.select(*columns).withColumn("mixed_source", mixed_source)
            .withColumn("_size", _volume()).withColumn("_ticket", ticket).withColumn("_bucket", F.pmod("_ticket", F.lit(buckets))))
    # Running volume of a source in two steps, so that no source has to pass through one task.
    before = (rows.groupBy("mixed_source", "_bucket").agg(F.sum("_size").alias("_sum"))
              .withColumn("_before", F.sum("_sum").over(Window.partitionBy("mixed_source").orderBy("_bucket")) - F.col("_sum")).drop("_sum"))
    inside = Window.partitionBy("mixed_source", "_bucket").orderBy("_ticket", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.join(before, ["mixed_source", "_bucket"])
              .withColumn("place", F.col("_before") + F.sum("_size").over(inside) - F.col("_size")))
    placed = placed.withColumn("_block", F.floor(F.col("place") / block_chars))
    return (placed.join(slots, ["mixed_source", "_block"])
            .select(*columns, "mixed_source", "slot", "place"))
