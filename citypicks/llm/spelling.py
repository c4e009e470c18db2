"""Spelling variants: words that differ by one letter, led back to their most common form.

For every word the possible edits are generated and looked up in Bloom filters of the
vocabulary, one for each word length, which fit into every task.  Only edits that the
filters know are sent to a join with the vocabulary, which tells real words from false alarms.
The filters have a fixed total size: a vocabulary beyond it costs more false alarms, no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypicks.llm.arrays import lower_ascii, mix, slices, span_hashes, text_chunks, word_spans
from citypicks.operators.sizing import materialize, materialize_result, temporary_tables

# Cells of 64 bits that all filters have together (32 MB), and the length from which words share one.
FILTER_CELLS, LONG_WORD = 1 << 22, 64
EDITS_AT_ONCE = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_NOT_A_LETTER = np.ones(256, bool)
_NOT_A_LETTER[range(97, 123)] = False


def latin_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of a-z and U+00C0 to U+00FF in lower-cased texts, where each text's begin, and their numbers of letters."""
    wide = np.flatnonzero(data == 0xC3)  # leads exactly the letters beyond ASCII
    marked = data.copy()
    marked[wide] = marked[wide + 1] = 97
    starts, ends, begin = word_spans(marked, bounds, _NOT_A_LETTER)
    return starts, ends, begin, ends - starts - (np.searchsorted(wide, ends) - np.searchsorted(wide, starts))


def _count_words(least_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for _, data, bounds in text_chunks(batch.column("text")):
                data = lower_ascii(data)
                starts, ends, _, letters = latin_words(data, bounds)
                long = letters >= least_letters
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                text = data.tobytes()
                words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], names=["word", "n"])
    return run


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): the words of all texts with at least so many letters and occurrences; A-Z count as a-z."""
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_count_words(least_letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points (words x length) of the words of each length."""
    texts = words.to_pylist()
    lengths = np.array([len(w) for w in texts])
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        codes = np.frombuffer("".join([texts[r] for r in rows.tolist()]).encode("utf-32-le", "surrogatepass"), np.uint32)
        yield rows, codes.reshape(len(rows), length).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    powers = np.full(length + 1, _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _cell_and_bits(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a filter of ``cells`` cells (a power of two) keeps a word, and its four bits there."""
    hashes = mix(hashes)
    bits = np.zeros(hashes.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return ((hashes >> np.uint64(24)) & np.uint64(cells - 1)).astype(np.int64), bits


def _fill(cells: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column("word")):
                length = codes.shape[1]
                shard = min(length, LONG_WORD)
                cell, bits = _cell_and_bits((codes * _powers(length)[:length]).sum(1), cells[shard])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), shard, np.int32)), pa.array(cell), pa.array(bits.view(np.int64))], names=["shard", "cell", "bits"])
    return run


def length_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of each length; at most FILTER_CELLS cells, and one a filter, reach the driver."""
    counts = {r.shard: r["count"] for r in words.filter("word <> ''").groupBy(F.least(F.char_length("word"), F.lit(LONG_WORD)).alias("shard")).count().collect()}
    room = min(1.0, FILTER_CELLS / max(1, sum(counts.values())))
    filters = {shard: np.zeros(1 << max(0, int(n * room).bit_length() - 1), np.uint64) for shard, n in counts.items()}
    filled = words.mapInArrow(_fill({shard: len(f) for shard, f in filters.items()}), "shard int, cell long, bits long")
    table = filled.groupBy("shard", "cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    shard, cell, bits = (table.column(c).to_numpy() for c in ("shard", "cell", "bits"))
    for k, own in filters.items():
        own[cell[shard == k]] = bits[shard == k].view(np.uint64)
    return filters


def _known(filters: dict[int, np.ndarray], length: int, hashes: np.ndarray) -> np.ndarray:
    own = filters.get(min(length, LONG_WORD))
    if own is None:
        return np.zeros(hashes.shape, bool)
    cell, bits = _cell_and_bits(hashes, len(own))
    return own[cell] & bits == bits


def _edits(filters, letters: str):
    """Edits of every word that the filters know: a letter left out, or replaced by a later one of ``letters``.
    Each pair of words one edit apart is found from exactly one of the two."""
    codes_of_letters = np.array([ord(c) for c in letters], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for rows, every in _by_length(batch.column("word")):
                length = every.shape[1]
                powers, step = _powers(length), max(1, EDITS_AT_ONCE // (length * max(1, len(letters))))
                for lo in range(0, len(rows), step):
                    codes, found = every[lo: lo + step], []
                    parts = codes * powers[:length]
                    upto = np.cumsum(parts, axis=1)
                    total = upto[:, -1:]
                    shorter = upto - parts + (total - upto) * _BASE_INVERSE
                    fresh = np.ones(codes.shape, bool)  # leaving out either of two equal neighbours gives one word
                    fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
                    for r, i in np.argwhere(fresh & _known(filters.value, length - 1, shorter)).tolist():
                        word = texts[rows[lo + r]]
                        found.append((rows[lo + r], word[:i] + word[i + 1:]))
                    width = max(1, EDITS_AT_ONCE // max(1, len(letters)))
                    for i0 in range(0, length, width):
                        own = codes[:, i0: i0 + width, None]
                        replaced = total[:, :, None] + (codes_of_letters - own) * powers[i0: i0 + own.shape[1], None]
                        for r, i, k in np.argwhere((codes_of_letters > own) & _known(filters.value, length, replaced)).tolist():
                            word = texts[rows[lo + r]]
                            found.append((rows[lo + r], word[:i0 + i] + letters[k] + word[i0 + i + 1:]))
                    if found:
                        at, near = zip(*found)
                        yield pa.RecordBatch.from_arrays([pa.array([texts[r] for r in at]), pa.array(n[list(at)]), pa.array(near)], names=["word", "n", "near"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of words (word, n) that are one inserted, deleted or replaced letter apart, once."""
    letters = "".join(sorted(r.c for r in words.select(F.explode(F.split("word", "")).alias("c")).distinct().collect() if r.c))
    filters = words.sparkSession.sparkContext.broadcast(length_filters(words))
    edits = words.select("word", "n").mapInArrow(_edits(filters, letters), "word string, n long, near string")
    return edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for all (word, form), following forms to the last; each round doubles the way that is covered."""
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(links.join(further, "root", "left"))
        if joined.filter("next is not null").isEmpty():
            return links
        links = materialize(joined.select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), whose words are distinct.

    ``form`` is the most common word one letter away (ties: the first by code point) if it
    is at least ``times`` as common as the word, else null; ``root`` is what forms lead to in the end,
    the word itself without one.  ``n_near`` counts all words one letter away.  Null and empty
    words are left out, no words give no rows.
    """
    with temporary_tables(words.sparkSession):
        words = materialize(words.filter("word <> '' and n is not null").select("word", F.col("n").cast("long").alias("n")))
        pairs = materialize(near_words(words))
        best = F.min(F.struct(-F.col("near_n"), F.col("near")))
        both = pairs.union(pairs.select("near", "near_n", "word", "n"))
        near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
        common = -F.col("best.col1") >= times * F.col("n")
        near = materialize(near.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.col1")).alias("form_n")))
        roots = _last_forms(near.filter("form is not null"))
        return materialize_result(words.join(near, "word", "left").join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
