"""Set-similarity self-join of texts on word n-grams.

Texts link when the Jaccard similarity of their n-gram sets reaches a threshold.
Each text puts its rarest n-grams (its prefix) in front: two texts that link must
share one of them, so only texts with a common prefix n-gram meet.  Length,
positional and suffix filters discard most of those pairs, and each pair that is
left is verified once, on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypicks.llm.arrays import mix, pack_texts, shingle_sets, signed, slices, unpack_texts
from citypicks.operators.components import connected_components, settled
from citypicks.operators.sizing import materialize

# Rarity comes from counts in this many hash cells: a table of fixed size, whatever the corpus.
RARITY_BITS = 17
# Texts that share a prefix n-gram are paired directly up to this many; larger groups first link through a few of their own.
DIRECT_PAIRS = 12

_POSTING = "token long, doc long, set_hash long, n int, position int, outline long"


def _needed(size_sum: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap with which two sets of that total size reach the similarity."""
    return -(-percent * size_sum // (100 + percent))


def _sets(batches: Iterator[pa.RecordBatch], words: int):
    for batch in batches:
        yield from zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words))


def _summarise(words: int):
    """Per text its set's size and 128-bit fingerprint; per partition the n-gram counts by hash cell."""
    def run(batches):
        cells = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            if sets:
                cells += np.bincount((np.concatenate(sets) >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(cells))
            one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            two = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(signed(one)),
                pa.array(signed(two)), pa.nulls(len(sets), pa.int32())], names=["doc_id", "n", "one", "two", "cell"])
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(used), pa.int64()), pa.array(cells[used]), pa.nulls(len(used), pa.int64()),
            pa.nulls(len(used), pa.int64()), pa.array(used.astype(np.int32))], names=["doc_id", "n", "one", "two", "cell"])
    return run


def _prefixes(words: int, percent: int, counts):
    """The prefix n-grams of every distinct set of a partition."""
    def run(batches):
        seen, rarity = set(), counts.value
        for batch in batches:
            out = []
            for doc, s in _sets(iter([batch]), words):
                key = (len(s), int(s.sum(dtype=np.uint64)))
                if not len(s) or key in seen:
                    continue
                seen.add(key)
                common = rarity[(s >> np.uint64(64 - RARITY_BITS)).astype(np.int64)]
                length = len(s) - -(-percent * len(s) // 100) + 1
                front = np.lexsort((s, common))[:length]
                outline = np.bincount((s & np.uint64(7)).astype(np.int64), minlength=8).astype(np.uint8).view(np.int64)[0]
                out.append((s[front], np.full(length, doc), np.full(length, key[1], np.uint64), np.full(length, len(s), np.int32),
                            np.arange(length, dtype=np.int32), np.full(length, outline)))
            if out:
                a = [np.concatenate(x) for x in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(signed(x) if x.dtype == np.uint64 else x) for x in a],
                                                 names=["token", "doc", "set_hash", "n", "position", "outline"])
    return run


def _passes(t: dict, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether the postings i and j can belong to texts that link."""
    n, m = t["n"][i].astype(np.int64), t["n"][j].astype(np.int64)
    need = _needed(n + m, percent)
    ok = (t["doc"][i] != t["doc"][j]) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
    ok &= 1 + np.minimum(n - t["position"][i] - 1, m - t["position"][j] - 1) >= need
    # An outline counts a set's n-grams in 8 classes, modulo 256; the sets differ in at least as many as these counts do.
    more = t["outline"][i].view(np.uint8) - t["outline"][j].view(np.uint8)
    apart = np.minimum(more, -more).reshape(-1, 8).sum(1, dtype=np.int64)
    return ok & (apart <= n + m - 2 * need)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict]:
    """Columns of runs of whole groups, from batches sorted by ``key``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        keys = rest.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield {c: rest.column(c).to_numpy()[:cut] for c in rest.column_names}
            rest = rest.slice(cut)
    if rest is not None and rest.num_rows:
        yield {c: rest.column(c).to_numpy() for c in rest.column_names}


def _pairs(percent: int):
    """Candidate pairs of the groups that share a token; members of large groups come along for the second round."""
    def run(batches):
        for t in whole_groups(batches, "token"):
            new = np.concatenate(([True], (t["token"][1:] != t["token"][:-1]) | (t["set_hash"][1:] != t["set_hash"][:-1]) | (t["n"][1:] != t["n"][:-1])))
            t = {k: v[new] for k, v in t.items()}  # copies of one set count once
            starts = np.flatnonzero(np.concatenate(([True], t["token"][1:] != t["token"][:-1])))
            sizes = np.diff(np.append(starts, len(t["token"])))
            group, size = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes)
            found = []
            for lag in range(1, min(DIRECT_PAIRS, int(sizes.max()))):
                i = np.flatnonzero((group[lag:] == group[:-lag]) & (size[lag:] <= DIRECT_PAIRS))
                found.append((i, i + lag))
            large = np.flatnonzero(size > DIRECT_PAIRS)
            for hub in range(3):  # those whose rarest n-grams are shared ones: the least edited copies
                found.append((starts[group[large]] + hub, large))
            i, j = (np.concatenate(x) for x in zip(*found))
            keep = _passes(t, i, j, percent)
            a, b = t["doc"][i[keep]], t["doc"][j[keep]]
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
            columns = ("token", "n", "position", "outline")
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])] + [pa.nulls(len(pairs), pa.from_numpy_dtype(t[c].dtype)) for c in columns],
                names=["a", "b", *columns])
            if len(large):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(t["doc"][large]), pa.nulls(len(large), pa.int64())] + [pa.array(t[c][large]) for c in columns], names=["a", "b", *columns])
    return run


def _pairs_across(percent: int):
    """Candidate pairs of one token's members in different components."""
    def run(batches):
        for t in whole_groups(batches, "token"):
            t["doc"] = t["a"]
            edges = np.append(np.flatnonzero(np.concatenate(([True], t["token"][1:] != t["token"][:-1]))), len(t["token"]))
            for lo, hi in zip(edges[:-1], edges[1:]):
                for i in range(lo, hi):
                    # Sorted by component: everything behind this component's last member is in another one.
                    j = np.arange(np.searchsorted(t["component"][lo:hi], t["component"][i], "right") + lo, hi)
                    j = j[_passes(t, np.full(len(j), i), j, percent)]
                    if len(j):
                        a, b = np.full(len(j), t["a"][i]), t["a"][j]
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
    return run


def _verified(words: int, percent: int):
    def run(batches):
        for batch in slices(batches):
            keep = []
            for s, t in zip(*(shingle_sets(unpack_texts(batch.column(c)), words) for c in ("text_a", "text_b"))):
                both = np.intersect1d(s, t, assume_unique=True).size
                keep.append(100 * both >= percent * (len(s) + len(t) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def ngram_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Texts link when 100 * intersection >= percent * union of their sets of
    ``words``-word n-grams; component_id is the smallest doc_id reachable by links.
    A shorter text is one n-gram as a whole; a text that is null or has no words
    has an empty set and links with nothing, as does a row without doc_id.  Repeated doc_ids give repeated rows.
    No link between texts of different components is lost: members of a large
    group that are joined already are not compared again, all others are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    summary = settled(docs.mapInArrow(_summarise(words), "doc_id long, n long, one long, two long, cell int"))
    sets = summary.filter("cell is null").select("doc_id", "n", "one", "two")
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    for cell, n in summary.filter("cell is not null").groupBy("cell").agg(F.sum("n")).toLocalIterator():
        counts[cell] = n
    counts = spark.sparkContext.broadcast(counts)

    known = docs.filter("doc_id is not null")
    postings = known.mapInArrow(_prefixes(words, percent, counts), _POSTING)
    candidates = settled(postings.repartition("token").sortWithinPartitions("token", "position", "set_hash", "n", "doc")
                         .mapInArrow(_pairs(percent), "a long, b long, token long, n int, position int, outline long"))
    pairs = settled(candidates.filter("b is not null").select("a", "b").distinct())
    large = candidates.filter("b is null").drop("b")

    def links(found: DataFrame) -> DataFrame:
        members = found.select("a").union(found.select("b")).distinct().withColumnRenamed("a", "doc_id")
        # Sort-merge joins at every size: a plan that changes with the input would hide what it costs to shuffle texts.
        texts = materialize(known.mapInArrow(pack_texts, "doc_id long, data binary").join(members.hint("merge"), "doc_id", "left_semi"))
        both = (found.join(texts.select(F.col("doc_id").alias("a"), F.col("data").alias("text_a")).hint("merge"), "a")
                .join(texts.select(F.col("doc_id").alias("b"), F.col("data").alias("text_b")).hint("merge"), "b"))
        return both.select("a", "b", "text_a", "text_b").mapInArrow(_verified(words, percent), "a long, b long")

    same = sets.filter("n > 0 and doc_id is not null").groupBy("n", "one", "two").agg(F.min("doc_id").alias("b"))
    copies = sets.join(same, ["n", "one", "two"]).select(F.col("doc_id").alias("a"), "b").filter("a <> b")
    joined = connected_components(copies.union(links(pairs)))

    labelled = large.join(joined.withColumnRenamed("id", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    mixed = labelled.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("token")
    rest = (labelled.join(mixed, "token", "left_semi").repartition("token").sortWithinPartitions("token", "component", "a")
            .mapInArrow(_pairs_across(percent), "a long, b long").distinct())
    rest = settled(rest.join(pairs, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        joined = connected_components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links(rest)))
    return (sets.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
