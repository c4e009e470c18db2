"""Documents resampled towards a target distribution.

Every run of one to three words falls into one of BUCKETS buckets.  How much more common
a bucket is in the target texts than in all documents is its gain; a document's weight
is the sum over its runs, read from one array of gains.  Gumbel noise turns the highest
weights into a draw without replacement.  The draw is ranked by a radix sort of the
whole corpus: each pass counts one digit of the key per block of rows, and prefix sums over
these counts say where every row goes, so no task ever sees more than its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypicks.llm.arrays import lower_ascii, text_chunks, word_spans
from citypicks.llm.checksums import followed_by, joined, span_checksums
from citypicks.operators.sizing import materialize, materialize_result, temporary_tables

BUCKETS, RUN_WORDS = 10_000, 3
DIGIT_BITS, BLOCK_BITS = 9, 13

# Words are runs of digits, letters a-z and everything beyond ASCII.
_BETWEEN_WORDS = np.ones(256, bool)
_BETWEEN_WORDS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def word_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], np.ndarray]]:
    """For chunks of whole texts: index of the first text, where each text's words begin, the
    buckets of all runs of one, two and three words by their first word, and each word's text."""
    for first, data, bounds in text_chunks(column):
        data = lower_ascii(data)
        starts, ends, begin = word_spans(data, bounds, _BETWEEN_WORDS)
        single = span_checksums(data, starts, ends)
        runs, longest = [single % np.uint32(BUCKETS)], single
        for words in range(2, RUN_WORDS + 1):
            last = slice(words - 1, None)
            longest = joined(followed_by(longest[: len(single[last])], 32), single[last], (ends - starts)[last])
            runs.append(longest % np.uint32(BUCKETS))
        yield first, begin, runs, np.repeat(np.arange(len(begin) - 1), np.diff(begin))


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, runs, text in word_runs(batch.column("text")):
            for k, buckets in enumerate(runs):
                total += np.bincount(buckets[text[: len(text) - k] == text[k:]], minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select(F.col("text").cast("string")).mapInArrow(_count_buckets, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more common each bucket is in the target, smoothed by one run a bucket."""
    return np.floor(1000 * np.log((target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS))))).astype(np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, weight = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for first, begin, runs, _ in word_runs(batch.column("text")):
                own = slice(first, first + len(begin) - 1)
                words[own] = np.diff(begin)
                for k, buckets in enumerate(runs):
                    sums = np.concatenate(([0], np.cumsum(gains[buckets])))
                    last = np.minimum(np.maximum(begin[:-1], begin[1:] - k), len(buckets))
                    weight[own] += sums[last] - sums[np.minimum(begin[:-1], len(buckets))]
            features = sum(np.maximum(0, words - k) for k in range(RUN_WORDS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)], names=["doc_id", "n_words", "n_features", "weight"])
    return run


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Repeatable noise in thousandths; the highest sums of log weight and noise are a draw by weight without replacement."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0))).cast("long")


def sorted_places(rows: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in the order of whole-number ``keys`` (column, descending).

    A least-significant-digit radix sort.  Places are dealt into blocks of 2 ** BLOCK_BITS
    rows; each pass is a stable counting sort by DIGIT_BITS bits of a key.  Only digits in
    use get a pass.  Equal rows get neighbouring places.
    """
    limits = rows.agg(*[f(F.col(k)).alias(f"{n}{i}") for i, (k, _) in enumerate(keys) for n, f in (("low", F.min), ("high", F.max))]).first()
    digits = []
    for i, (key, descending) in reversed(list(enumerate(keys))):
        low, high = limits[f"low{i}"] or 0, limits[f"high{i}"] or 0
        above = F.lit(high) - F.col(key) if descending else F.col(key) - F.lit(low)
        digits += [F.shiftright(above, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int") for shift in range(0, (high - low).bit_length(), DIGIT_BITS)]
    rows = materialize(rows.withColumn("place", F.monotonically_increasing_id()))  # stored, since both sides of a pass must see the same places
    if not digits:
        digits = [F.lit(0)]
    # How many rows have each digit doesn't depend on their order: one count serves all passes.
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("pass"), d.alias("digit")) for k, d in enumerate(digits)])).alias("d")
    totals = np.zeros((len(digits), 1 << DIGIT_BITS), np.int64)
    for k, digit, n in rows.select(each).groupBy("d.pass", "d.digit").count().collect():
        totals[k, digit] = n
    for digit, total in zip(digits, totals):
        rows = materialize(_counting_pass(rows, digit, np.cumsum(total) - total))
    return rows


def _counting_pass(rows: DataFrame, digit: Column, first: np.ndarray) -> DataFrame:
    """One stable pass: rows in order of ``digit``, and of their place where it is equal; ``first`` has each digit's first place."""
    rows = rows.withColumn("_block", F.shiftright("place", BLOCK_BITS)).withColumn("_digit", digit)
    before = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    base = F.element_at(F.array(*[F.lit(int(x)) for x in first]).cast("array<long>"), F.col("_digit") + 1)
    starts = (rows.groupBy("_digit", "_block").agg(F.count("*").alias("n"))
              .select("_block", "_digit", (base + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("_start")))
    within = Window.partitionBy("_block", "_digit").orderBy("place")
    return (rows.withColumn("place", F.row_number().over(within)).join(starts, ["_block", "_digit"])
            .withColumn("place", F.col("_start") + F.col("place") - 1).drop("_block", "_digit", "_start"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text); ``target`` has a column text.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded
    down: those with the highest scores, numbered by ``rank`` from 1, ties to the smaller
    doc_id.  Other documents have no rank.  Null and empty texts have no features and weight 0;
    rows without doc_id get no score and are never drawn.  Repeated rows are documents
    of their own.  An empty target makes common runs of words count as losses.
    """
    with temporary_tables(docs.sparkSession):
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
        weighed = materialize(docs.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
                              .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
        eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
        drawn = weighed.filter(eligible).count() * percent // 100
        ranked = sorted_places(weighed.filter(eligible), [("score", True), ("doc_id", False)])
        rank = F.when(F.col("place") < drawn, F.col("place") + 1)
        columns = ["doc_id", "n_features", "weight", "score"]
        return materialize_result(ranked.select(*columns, rank.alias("rank")).union(
            weighed.filter(~eligible).select(*columns, F.lit(None).cast("long"))))
