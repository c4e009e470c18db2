"""The language of a text, by character models that are learned from labelled texts.

Each language has an interpolated Kneser-Ney model over runs of up to ORDER characters.
The models lie side by side in sorted arrays of hashes, so one search gives a run's
probability in every language.  A text's language is the one that needs the fewest bits a
character for it.  Labelled texts that were kept out of the counts calibrate how sure a
decision is, and from how many bits on a text is like none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypicks.llm.arrays import slices, text_chunks
from citypicks.operators.sizing import materialize, materialize_result, temporary_tables

ORDER = 4
# Probabilities that the models of all languages hold for runs of each length: what tasks keep in memory.
MODEL_CELLS = 1 << 23
# One in so many labelled texts calibrates instead of being counted.
CALIBRATE_ONE_IN = 10
# Share of a language's own texts that may count as unlike it.
REJECTED = 0.002
UNKNOWN = "und"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CLASSES = 24  # of how clear a decision is, by powers of two of the bits that speak for it


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letters by code point; everything else is a space.  The last entry stands for all later planes."""
    lower = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0xFFFF)]
    return np.array([*lower, 32], np.uint32)


def _characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of a chunk's texts with single spaces for all between; each text has ORDER - 1 spaces in front."""
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    letters = _letters()[np.minimum(codes, 0xFFFF)]
    far = np.flatnonzero(codes > 0xFFFF)
    letters[far] = [c if chr(c).isalpha() else 32 for c in codes[far].tolist()]
    starts = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))[bounds]
    keep = letters != 32
    keep[1:] |= letters[:-1] != 32
    keep[starts[:-1][starts[:-1] < len(keep)]] = True  # a text's last space never swallows the next text's first one
    before = np.concatenate(([0], np.cumsum(keep)))[starts]
    pad = ORDER - 1
    return np.insert(letters[keep], np.repeat(before[:-1], pad), 32), before + pad * np.arange(len(before))


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of ORDER characters occurs in the texts of each language."""
    for batch in slices(batches):
        lang = batch.column("lang").dictionary_encode()
        of_text, names = lang.indices.to_numpy(), lang.dictionary.to_pylist()
        for first, data, bounds in text_chunks(batch.column("text")):
            letters, begin = _characters(data, bounds)
            text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
            windows = np.lib.stride_tricks.sliding_window_view(letters, ORDER) if len(letters) >= ORDER else np.zeros((0, ORDER), np.uint32)
            inside, hashes = text[: len(windows)] == text[ORDER - 1:], _hashes(letters)[-1]
            language = of_text[first + text[: len(windows)]]
            for k in np.unique(language).tolist():
                own = np.flatnonzero(inside & (language == k))
                _, at, n = np.unique(hashes[own], return_index=True, return_counts=True)
                runs = np.ascontiguousarray(windows[own[at]]).view(f"<U{ORDER}").ravel().tolist()
                yield pa.RecordBatch.from_arrays([pa.array([names[k]] * len(n), pa.string()), pa.array(runs, pa.string()), pa.array(n)], names=["lang", "run", "n"])


def _hashes(letters: np.ndarray) -> list[np.ndarray]:
    """Hashes of the runs of 1 to ORDER characters that start at each place."""
    wide = letters.astype(np.uint64) + np.uint64(1)
    found = [wide]
    for k in range(1, ORDER):
        found.append(found[-1][:-1] * _BASE + wide[k:])
    return found


def _levels(counts: DataFrame) -> list[DataFrame]:
    """(lang, run, n, p, back) for runs of 1 to ORDER characters: ``p`` is the discounted share of the run among those with
    the same characters but the last, ``back`` the share left for what shorter runs say.

    The longest runs have their counts, shorter ones the number of different characters before them.
    """
    found, level = [], counts
    for length in range(ORDER, 0, -1):
        level = materialize(level)
        few = level.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("ones"), F.count_if(F.col("n") == 2).alias("twos"))
        discount = F.greatest(F.lit(0.1), F.least(F.lit(0.9), F.col("ones") / F.greatest(F.lit(1), F.col("ones") + 2 * F.col("twos"))))
        alike = Window.partitionBy("lang", F.substring("run", 1, length - 1))
        total = F.sum("n").over(alike)
        found.append(level.join(few, "lang").withColumn("d", discount).select(
            "lang", "run", "n", ((F.col("n") - F.col("d")) / total).alias("p"), (F.col("d") * F.count("*").over(alike) / total).alias("back")))
        level = level.groupBy("lang", F.substring("run", 2, length).alias("run")).agg(F.count("*").alias("n"))
    return found[::-1]


@dataclass
class CharacterModels:
    """Logarithms of the probabilities of runs, and of the weights of shorter ones, as one column a language; rows by sorted hash."""

    names: list[str]
    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def log_probabilities(self, hashes: list[np.ndarray], at: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Of the characters at the places ``at``, each given those before it in a run of ``length``."""
        if not length:
            return np.full((len(at), len(self.names)), -np.log(len(_letters())), np.float32)
        known, rows = _find(self.runs[length - 1][0], hashes[length - 1][at - length + 1])
        found = self.runs[length - 1][1][rows]
        rest = np.flatnonzero(~known)
        if len(rest):
            found[rest] = self.log_probabilities(hashes, at[rest], length - 1) + self._back(hashes, at[rest], length)
        return found

    def _back(self, hashes: list[np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
        keys, weights = self.contexts[length - 1]
        known, rows = _find(keys, hashes[length - 2][at - length + 1] if length > 1 else np.zeros(len(at), np.uint64))
        return np.where(known[:, None], weights[rows], np.float32(0))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[rows] == wanted, rows


def _learn(examples: DataFrame) -> CharacterModels | None:
    counts = materialize(examples.mapInArrow(_count_runs, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")))
    names = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if not names:
        return None
    models = CharacterModels(names, [], [])
    for length, level in enumerate(_levels(counts), 1):
        common = level.groupBy("run").agg(F.max("n").alias("most")).orderBy(F.desc("most"), "run").limit(MODEL_CELLS // (2 * len(names) + 4))
        table = level.join(common, "run", "left_semi").select("lang", "run", "p", "back").toArrow()
        runs, row = np.unique(table.column("run").to_numpy(), return_inverse=True)
        language = np.searchsorted(names, table.column("lang").to_numpy().astype(str))
        letters = np.frombuffer("".join(runs).encode("utf-32-le"), np.uint32)
        hashes, last = _hashes(letters), np.arange(len(runs)) * length + length - 1
        before = hashes[length - 2][last - length + 1] if length > 1 else np.zeros(len(runs), np.uint64)
        contexts, of_run = np.unique(before, return_inverse=True)
        back = np.zeros((len(contexts), len(names)), np.float32)
        back[of_run[row], language] = np.log(table.column("back").to_numpy())
        models.contexts.append((contexts, back))
        share = np.zeros((len(runs), len(names)), np.float32)
        share[row, language] = table.column("p").to_numpy()
        share = np.log(share + np.exp(models.log_probabilities(hashes, last, length - 1) + back[of_run]))
        keys = hashes[length - 1][last - length + 1]
        order = np.argsort(keys)
        models.runs.append((keys[order], share[order]))
    return models


def _judge(models):
    """The two best languages of every text, in bits a character, and its number of characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            best, letters = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            bits = np.zeros((batch.num_rows, 2))
            for first, data, bounds in text_chunks(batch.column("text")):
                text, begin = _characters(data, bounds)
                hashes, starts = _hashes(text), begin[:-1] + ORDER - 1
                spoken = np.concatenate(([0], np.cumsum(text != 32)))[begin]
                own = np.flatnonzero(np.diff(spoken))
                if not len(own):
                    continue
                size = begin[1:][own] - starts[own]
                sums = np.concatenate(([0], np.cumsum(size)))
                at = np.arange(sums[-1]) + np.repeat(starts[own] - sums[:-1], size)
                need = -np.add.reduceat(models.value.log_probabilities(hashes, at).astype(np.float64), sums[:-1], axis=0) / np.log(2) / size[:, None]
                best[first + own], letters[first + own] = need.argmin(1), size
                need.sort(axis=1)
                bits[first + own] = need[:, [0, min(1, need.shape[1] - 1)]]
            names = pa.array([models.value.names[k] if n else None for k, n in zip(best.tolist(), letters.tolist())], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(bits[:, 0]), pa.array(bits[:, 1]), pa.array(letters)], names=["key", "found", "bits", "next_bits", "letters"])
    return run


def _clarity():
    """The class of the bits by which the best language beats the next one over the whole text."""
    return F.least(F.lit(_CLASSES - 1), F.floor(F.log2(1 + (F.col("next_bits") - F.col("bits")) * F.col("letters")))).cast("int")


def detect_language(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """(doc_id, lang, score, rejected, bits) for every row of ``docs`` (doc_id, text), learned from ``examples`` (text, lang).

    ``lang`` is the language that needs the fewest bits a character (``bits``), or UNKNOWN for texts that
    are null or have no letter, with score 0.  ``score`` is how often decisions as clear as this
    one were right among calibrating examples.  ``rejected`` marks texts that need more bits than
    nearly all such examples of their language: junk, or a language without examples.  Examples without
    text or lang are ignored; without any, every text is UNKNOWN.  A tenth of the examples, by a hash of the text,
    only calibrates, so a language needs others to be known.
    """
    spark = docs.sparkSession
    with temporary_tables(spark):
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        examples = examples.filter("text is not null and lang is not null").select("text", "lang")
        calibrating = F.pmod(F.xxhash64("text"), F.lit(CALIBRATE_ONE_IN)) == 0
        models = _learn(examples.filter(~calibrating))
        if models is None:
            return docs.select("doc_id", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("rejected"), F.lit(None).cast("double").alias("bits"))
        judge, columns = _judge(spark.sparkContext.broadcast(models)), "found string, bits double, next_bits double, letters long"
        tried = materialize(examples.filter(calibrating).select("lang", "text").mapInArrow(judge, f"key string, {columns}").filter("found is not null").withColumn("clarity", _clarity()))
        right, every = np.ones(_CLASSES), np.full(_CLASSES, 2.0)
        for r in tried.groupBy("clarity").agg(F.count_if(F.col("found") == F.col("key")).alias("right"), F.count("*").alias("n")).collect():
            right[r.clarity] += r.right
            every[r.clarity] += r.n
        sure = F.array(*[F.lit(float(x)) for x in np.maximum.accumulate(right / every)])
        usual = tried.filter("found = key").groupBy("found").agg(F.avg("bits").alias("usual"))
        excess = (F.col("bits") - F.col("usual")) * F.sqrt("letters")
        limits = usual.join(tried.filter("found = key").join(usual, "found").groupBy("found").agg(F.percentile_approx(excess, 1 - REJECTED, 10_000).alias("limit")), "found")
        judged = docs.mapInArrow(judge, f"key long, {columns}").join(F.broadcast(materialize(limits)), "found", "left")
        known = F.col("found").isNotNull()
        return materialize_result(judged.select(
            F.col("key").alias("doc_id"), F.coalesce("found", F.lit(UNKNOWN)).alias("lang"), F.when(known, F.get(sure, _clarity())).otherwise(0.0).alias("score"),
            F.coalesce(excess > F.col("limit"), F.lit(False)).alias("rejected"), F.when(known, F.col("bits")).alias("bits")))
