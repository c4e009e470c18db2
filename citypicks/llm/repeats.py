"""Repeated passages, found in suffix arrays.

A passage of at least ``length`` bytes that occurs twice has the same anchor in both
places: the byte position whose short hash is smallest within each ``length`` bytes.
Anchors with equal hashes meet in Spark.  Where their whole surroundings are equal, all but the
first repeat it.  The few different surroundings of an anchor, which hold the ends of
repeats, become small suffix arrays with common-prefix lengths.  A stack scan turns each into
its interval tree, and an interval whose suffixes differ in the byte before them is a
maximal repeat, reported with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypicks.llm.arrays import mix, pack_texts, signed, slices, span_hashes, text_chunks
from citypicks.llm.ngram_join import whole_groups
from citypicks.operators.sizing import materialize, materialize_result, temporary_tables

ANCHOR_WINDOW = 64  # anchor positions in each passage; a power of two
# What a task holds at once of a group of surroundings, however large.
TEXTS_HASHED, SUFFIXES_HELD, SUFFIXES_SORTED = 1000, 1 << 18, 16_384
ROWS_HELD = 1 << 16  # found places that a task holds before it merges or passes them on
PLACES_CUT = 8192  # surroundings in a batch


def _sliding(values: np.ndarray, pick) -> np.ndarray:
    """pick over each run of ANCHOR_WINDOW values."""
    step = 1
    while step < ANCHOR_WINDOW:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all passages of ``length`` bytes within the texts of a chunk."""
    gram = length - ANCHOR_WINDOW + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(len(data) - gram + 1)
    hashes = span_hashes(data, starts, starts + gram)
    least = _sliding(hashes, np.minimum)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(least)]
    least[np.arange(len(least)) + length > ends] = 0  # passages don't cross texts
    pad = np.zeros(ANCHOR_WINDOW - 1, np.uint64)
    at = np.flatnonzero((_sliding(np.concatenate((pad, least, pad)), np.maximum) == hashes) & (hashes > 0))
    return at, hashes[at]


def _surroundings(at: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """From where to where the passages with an anchor at these positions can reach."""
    return np.maximum(low, at - ANCHOR_WINDOW + 1), np.minimum(high, at + length)


def _first_of_group(*columns: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0)))


def _anchors(length: int):
    """Every anchor with its surroundings.  Of equal ones a chunk's first counts; the others repeat it and have a negative size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy()
            for first, data, bounds in text_chunks(batch.column("text"), 1 << 18):
                at, hashes = anchors(data, bounds, length)
                if not len(at):
                    continue
                text = np.searchsorted(bounds, at, "right") - 1
                low, high = _surroundings(at, bounds[text], bounds[text + 1], length)
                around = mix(span_hashes(data, low, high) + (at - low).astype(np.uint64))
                doc, start, end = ids[first + text], low - bounds[text], high - bounds[text]
                order = np.lexsort((start, doc, around, hashes))
                new = _first_of_group(hashes[order], around[order])
                size = np.where(new, 1, -1) * (end - start)[order]
                # Known repeats only pass through the next step, dealt by document.
                key = np.where(new, hashes[order], mix(doc[order].astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(key)), pa.array(signed(np.where(new, around[order], 0).astype(np.uint64))), pa.array(doc[order]),
                     pa.array(start[order].astype(np.int32)), pa.array(size.astype(np.int16))], names=["anchor", "around", "doc_id", "start", "size"])
    return run


def _compare_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which occurrences repeat an earlier one whole (no anchor), and which have an anchor that also has other surroundings."""
    for t in whole_groups(batches, "anchor"):
        known = t["size"] < 0
        new = _first_of_group(t["anchor"], t["around"]) & ~known
        group = np.cumsum(_first_of_group(t["anchor"])) - 1
        several = np.bincount(group, weights=new)[group] > 1
        keep = ~new | several
        yield pa.RecordBatch.from_arrays([pa.array(t["anchor"][keep], mask=~new[keep]), pa.array(t["doc_id"][keep]), pa.array(t["start"][keep]),
                                          pa.array(np.abs(t["size"][keep]))], names=["anchor", "doc_id", "start", "size"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the places listed with each text."""
    reader = zstandard.ZstdDecompressor()
    for batch in slices(batches):
        for doc, packed, places in zip(batch.column("doc_id").to_pylist(), batch.column("data"), batch.column("places")):
            data = reader.decompress(packed.as_py())
            anchor, start, size = places.values.flatten()
            for a in range(0, len(anchor), PLACES_CUT):
                b = a + PLACES_CUT
                cut = [data[x: x + n] for x, n in zip(start[a:b].to_pylist(), size[a:b].to_pylist())]
                yield pa.RecordBatch.from_arrays([anchor[a:b], pa.array(np.full(len(cut), doc, np.int64)), start[a:b], pa.array(cut, pa.binary())],
                                                 names=["anchor", "doc_id", "start", "bytes"])


def common_prefix_intervals(lcp: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(first, last, common length) of the intervals of a suffix array whose suffixes share ``least`` bytes or more.

    ``lcp[i]`` is the common length of suffixes i - 1 and i.  Intervals nest; each is as wide as its length allows.
    """
    found, stack = [], []  # stack: (first, length) of the open intervals, lengths rising
    for i, common in enumerate(lcp.tolist() + [0]):
        first = i - 1
        while stack and stack[-1][1] > common:
            first, length = stack.pop()
            found.append((first, i - 1, length))
        if common >= least and (not stack or stack[-1][1] < common):
            stack.append((first, common))
    return found


def maximal_repeats(texts: list[bytes], groups: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, text numbers, offsets) of every maximal repeat among the texts of a group: all places of a string of at
    least ``least`` bytes that differ, or end, before and after it."""
    sizes = np.array([len(t) for t in texts])
    width = int(sizes.max())
    padded = np.zeros((len(texts), 2 * width), np.uint8)
    for k, t in enumerate(texts):
        padded[k, : len(t)] = np.frombuffer(t, np.uint8)
    counts = np.maximum(0, sizes - least + 1)
    # Repeats never span suffixes with different first bytes, so a large group is gone through in parts, by a hash of these.
    parts = 1 + int(counts.sum()) // SUFFIXES_HELD
    for part in range(parts):
        text, offset, start = (np.concatenate(c) for c in zip(*_suffixes(padded, counts, groups, least, parts, part)))
        before = np.where(offset > 0, padded[text, offset - 1].astype(np.int64), -1 - text)
        # Only suffixes that share their first bytes with others, and not the byte before them with all of these, can start a maximal repeat.
        order = np.argsort(start, kind="stable")
        new = _first_of_group(start[order]) if len(order) else np.zeros(0, bool)
        kind = np.cumsum(new) - 1
        differs = np.bincount(kind, weights=~new & (before[order] != np.roll(before[order], 1)), minlength=1)
        some = order[differs[kind] > 0]
        edges = np.append(np.flatnonzero(_first_of_group(start[some])) if len(some) else [], len(some)).astype(np.int64)
        lo = 0
        while lo < len(edges) - 1:
            hi = max(lo + 1, int(np.searchsorted(edges, edges[lo] + SUFFIXES_SORTED, "right")) - 1)
            own = some[edges[lo]: edges[hi]]
            yield from _sorted_repeats(padded, sizes, groups, text[own], offset[own], before[own], least)
            lo = hi


def _suffixes(padded, counts, groups, least: int, parts: int, part: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, offset and hash of the first ``least`` bytes of the suffixes that belong to a part."""
    width = padded.shape[1]
    for first in range(0, len(counts), TEXTS_HASHED):
        own = counts[first: first + TEXTS_HASHED]
        text = np.repeat(np.arange(len(own)), own)
        offset = np.arange(len(text)) - np.repeat(np.cumsum(own) - own, own)
        place = text * width + offset
        text += first
        start = mix(span_hashes(padded[first: first + TEXTS_HASHED].ravel(), place, place + least) + groups[text].astype(np.uint64))
        mine = start % np.uint64(parts) == part
        yield text[mine], offset[mine], start[mine]


def _sorted_repeats(padded, sizes, groups, text, offset, before, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The maximal repeats among some suffixes (text, offset) with the bytes before them."""
    width = padded.shape[1] // 2
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[text, offset]
    keyed = np.concatenate((groups[text].astype(">u4").view(np.uint8).reshape(-1, 4), suffixes), axis=1)
    order = np.argsort(np.ascontiguousarray(keyed).view(f"V{width + 4}").ravel(), kind="stable")
    text, offset, before, keyed = text[order], offset[order], before[order], keyed[order]
    differ = keyed[1:] != keyed[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width + 4) - 4
    left = sizes[text] - offset
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    changes = np.concatenate(([0, 0], np.cumsum(before[1:] != before[:-1])))
    for lo, hi, length in common_prefix_intervals(np.concatenate(([0], common)), least):
        if changes[hi + 1] > changes[lo + 1]:
            yield length, text[lo: hi + 1], offset[lo: hi + 1]


def _occurrences(t: dict, own: slice, group: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int, int]]:
    """(documents, starts, whether each is a later occurrence, number of the first, size) of every maximal repeat of some groups."""
    doc, start = t["doc_id"][own], t["start"][own].astype(np.int64)
    rank = np.unique(doc, return_inverse=True)[1] << 32
    for size, text, offset in maximal_repeats(t["bytes"][own].tolist(), group, length):
        place = start[text] + offset
        at = rank[text] + place
        first = int(at.argmin())
        yield doc[text], place, at > at[first], first, size


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of bytes that spans cover together."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    above = (np.cumsum(_first_of_group(doc)) - 1) << 32  # keeps documents apart
    reach = np.maximum.accumulate(above + end)
    new = np.concatenate(([True], (above + start)[1:] > reach[:-1]))
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
    return doc[new], start[new], reach[last] - above[last]


def _repeats(length: int, covered: bool, texts_at_once: int = 200):
    """Occurrences of the maximal repeats among surroundings, sorted by anchor; or only the runs that later occurrences cover.

    Repeats nest, so that a place can occur in very many of them; the runs are few."""
    def pack(found: list) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*found)]
        if covered:
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1].astype(np.int32)), pa.array((columns[2] - columns[1]).astype(np.int32))],
                                              names=["doc_id", "start", "size"])
        return pa.RecordBatch.from_arrays([pa.array(c, type=ty) for c, ty in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()])],
                                          names=["first_doc", "first_start", "doc_id", "start", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, rows = [], 0
        for t in whole_groups(batches, "anchor"):
            edges = np.append(np.flatnonzero(_first_of_group(t["anchor"])), len(t["anchor"]))
            lo = 0
            while lo < len(edges) - 1:
                hi = max(lo + 1, int(np.searchsorted(edges, edges[lo] + texts_at_once, "right")) - 1)
                group = np.repeat(np.arange(hi - lo), np.diff(edges[lo: hi + 1]))
                for doc, place, later, first, size in _occurrences(t, slice(edges[lo], edges[hi]), group, length):
                    if covered:
                        out.append((doc[later], place[later], place[later] + size))
                    else:
                        out.append((np.full(len(doc), doc[first]), np.full(len(doc), place[first]), doc, place, np.full(len(doc), size)))
                    rows += len(doc)
                    if rows >= ROWS_HELD:
                        if covered:
                            out = [_merged(*(np.concatenate(c) for c in zip(*out)))]
                            rows = len(out[0][0])
                        if rows >= ROWS_HELD // 2:
                            yield pack(out)
                            out, rows = [], 0
                lo = hi
        if rows:
            yield pack([_merged(*(np.concatenate(c) for c in zip(*out)))] if covered else out)
    return run


def _passages(docs: DataFrame, length: int, covered: bool) -> tuple[DataFrame, DataFrame]:
    """What suffix arrays find (see _repeats), and the places (doc_id, start, size) whose whole surroundings repeat earlier ones."""
    texts = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    met = materialize(texts.mapInArrow(_anchors(length), "anchor long, around long, doc_id long, start int, size short")
                      .repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id", "start")
                      .mapInArrow(_compare_surroundings, "anchor long, doc_id long, start int, size short"))
    whole = met.filter("anchor is null")
    places = met.filter("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", F.col("size").cast("int").alias("size"))).alias("places"))
    cut = texts.mapInArrow(pack_texts, "doc_id long, data binary").join(places.hint("merge"), "doc_id").select("doc_id", "data", "places").mapInArrow(_cut_out, "anchor long, doc_id long, start int, bytes binary")
    schema = "doc_id long, start int, size int" if covered else "first_doc long, first_start int, doc_id long, start int, size int"
    ends = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats(length, covered), schema)
    return ends, whole.select("doc_id", "start", F.col("size").cast("int").alias("size"))


def repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """(first_doc, first_start, doc_id, start, size): occurrences of repeated strings of at least ``length`` bytes.

    The first two columns name a repeat's first occurrence, by doc_id and start.  Every
    string of ``length`` bytes that occurs more than once lies in a reported repeat at each of
    its places.  Long repeats come in overlapping parts of up to ``length`` + 63 bytes; parts that
    are the same up to the ends of what surrounds them are reported for the later
    places only, without their first occurrence.  Texts are read as UTF-8 bytes.  Nothing matches across
    documents.  Null and short texts have no repeats, and rows without doc_id are left out.
    """
    ends, whole = _passages(docs, length, covered=False)
    nothing = F.lit(None)
    return ends.union(whole.select(nothing.cast("long"), nothing.cast("int"), "doc_id", "start", "size"))


def _remove(hashed: bool):
    """The merged runs that go from each text, and the rest of it or only its SHA-256."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in slices(batches):
            out = []
            for doc, packed, spans in zip(batch.column("doc_id").to_pylist(), batch.column("data"), batch.column("spans")):
                data = reader.decompress(packed.as_py())
                merged = []
                if spans.is_valid:
                    starts, sizes = (x.to_numpy() for x in spans.values.flatten())
                    order = np.argsort(starts, kind="stable")
                    starts, ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
                    new = np.concatenate(([True], starts[1:] > ends[:-1]))
                    merged = list(zip(starts[new].tolist(), ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)].tolist()))
                kept, at = [], 0
                for a, b in merged:
                    kept.append(data[at:a])
                    at = b
                kept = b"".join([*kept, data[at:]])
                out.append((doc, len(data), merged, hashlib.sha256(kept).digest() if hashed else kept))
            docs, sizes, merged, kept = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()), pa.array([[{"start": a, "end": b} for a, b in m] for m in merged], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])
    return run


@contextmanager
def _small_batches(spark: SparkSession, size: str = "1m") -> Iterator[None]:
    """Texts travel between Spark and Python in small batches while the block runs, since both sides hold several copies of each."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def remove_repeats(docs: DataFrame, length: int = 100, hashed: bool = False) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): every text without the bytes that repeat an earlier passage.

    A byte goes if a string of ``length`` bytes around it also starts earlier, in a
    document with a smaller doc_id or before in the same one; repeats are judged on the
    texts as they came.  ``removed`` lists the maximal runs that went (start, end), ``kept`` is
    the rest as bytes, which may cut a character, or its SHA-256 if ``hashed``.  Null and empty texts give no bytes.
    doc_ids must be unique; rows without one stay whole.
    """
    with _small_batches(docs.sparkSession), temporary_tables(docs.sparkSession):
        ends, whole = _passages(docs, length, covered=True)
        spans = ends.union(whole).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
        packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack_texts, "doc_id long, data binary")
        return materialize_result(packed.join(spans.hint("merge"), "doc_id", "left").select("doc_id", "data", "spans").mapInArrow(
            _remove(hashed), "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))
