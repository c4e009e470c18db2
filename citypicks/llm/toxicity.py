"""Toxicity scores from the nearest labelled examples.

Documents and labelled examples are TF-IDF vectors over all terms of the examples: words, and
the first letters of words, which also catch forms not seen before.  Terms that tell toxic
examples from clean ones count in full, the others a little.  An inverted index in blocks, each with
the highest weight of every common term, finds a document's nearest examples by exact cosine while
skipping blocks that cannot hold one.  Their votes, weighted by nearness, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypicks.llm.arrays import lower_ascii, mix, span_hashes, signed, text_chunks, word_spans
from citypicks.operators.sizing import materialize
from citypicks.plans.inputs import spread

# Labelled documents to learn from, and the different terms that one may have: both bound what tasks hold in memory.
MAX_EXAMPLES, EXAMPLE_TERMS = 4_000, 20_000
# A term is telling if this many examples have it, mostly toxic ones for their number, and its chi-squared is beyond chance among millions of terms.
MIN_EXAMPLES, MIN_CHI2 = 4, 30.0
# What the other terms count; chosen by scoring each example of the training rows by the others.
OTHER_TERMS = 0.1
STEM_BYTES = 4
NEIGHBOURS, BLOCK = 16, 64
# Terms that most examples have are kept as rows of weights, the others as lists of the examples that have them.
COMMON_TERMS = 512
TEXTS_AT_ONCE = 256
# Votes of an average example that every score starts from.
PRIOR_VOTES = 0.5
THRESHOLD = 0.3

_NOT_A_LETTER = np.ones(256, bool)
_NOT_A_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(index, hashes of its terms in order) for every text."""
    for first, data, bounds in text_chunks(column):
        data = lower_ascii(data)
        starts, ends, begin = word_spans(data, bounds, _NOT_A_LETTER)
        words = span_hashes(data, starts, ends)
        long = ends - starts > STEM_BYTES
        stems = mix(span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES)) + np.uint64(1))
        for k, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
            yield first + k, np.concatenate((words[a:b], stems[a:b][long[a:b]]))


def _counted(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index, sorted hashes of its different terms, how often it has each) for every text."""
    for k, terms in _terms(column):
        yield k, *np.unique(terms, return_counts=True)


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of labelled documents, but for those with more than EXAMPLE_TERMS."""
    for batch in batches:
        found = [(k, signed(terms), times) for k, terms, times in _counted(batch.column("text")) if len(terms) <= EXAMPLE_TERMS]
        rows, terms, times = zip(*found) if found else ((), (), ())
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("toxic").take(rows), pa.array(terms, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                                         names=["doc_id", "toxic", "terms", "times"])


def _known(vocabulary: np.ndarray, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted vocabulary of those terms that it has, and their counts."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(vocabulary, terms)
    has = vocabulary[np.minimum(at, len(vocabulary) - 1)] == terms
    return at[has], times[has]


def _document_frequencies(vocabulary):
    """How many documents of a partition have each term; term -1 counts them all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents = vocabulary.value, 0
        n = np.zeros(len(known), np.int64)
        for batch in batches:
            documents += batch.num_rows
            for _, terms, times in _counted(batch.column("text")):
                n[_known(known, terms, times)[0]] += 1
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(n[some], documents))], names=["term", "n"])
    return run


def telling_terms(terms: np.ndarray, toxic: np.ndarray, size: int, n_toxic: int, n_clean: int) -> np.ndarray:
    """Which of ``size`` terms tell toxic examples from clean ones, given every example's terms and, next to each, its label."""
    a, has = np.bincount(terms, toxic, size), np.bincount(terms, minlength=size)
    b, n = has - a, n_toxic + n_clean
    chi2 = n * (a * n_clean - b * n_toxic) ** 2 / np.maximum(1.0, has * (n - has) * float(n_toxic * n_clean))
    return (has >= MIN_EXAMPLES) & (has < n) & (a * n_clean > b * n_toxic) & (chi2 >= MIN_CHI2)


class ExampleIndex:
    """Labelled examples by term, in blocks of those with the same strongest term.

    ``vectors`` has each example's terms (places in the vocabulary) and how often it has them,
    ``weight`` what each term counts.
    """

    def __init__(self, doc: np.ndarray, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray):
        self.weight, self.prior = weight, float(toxic.mean()) if len(toxic) else 0.0
        weights = [self.weigh(*v) for v in vectors]
        strongest = np.array([t[w.argmax()] if len(t) else -1 for (t, _), w in zip(vectors, weights)], np.int64)
        order = np.lexsort((doc, strongest))
        self.doc, self.toxic = doc[order], toxic[order].astype(float)
        self.blocks = -(-len(doc) // BLOCK)
        terms = np.concatenate([vectors[i][0] for i in order] or [np.zeros(0, np.int64)])
        entry = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        value = np.concatenate([weights[i] for i in order] or [np.zeros(0)]).astype(np.float32)
        has = np.bincount(terms, minlength=len(weight))
        common = np.argsort(-has, kind="stable")[:COMMON_TERMS]
        self.row = np.full(len(weight), -1, np.int32)
        self.row[common] = np.arange(len(common))
        dense = self.row[terms] >= 0
        self.common = np.zeros((self.blocks * BLOCK, len(common)), np.float32)
        self.common[entry[dense], self.row[terms[dense]]] = value[dense]
        self.highest = self.common.reshape(self.blocks, BLOCK, -1).max(1) if self.blocks else self.common
        by_term = np.flatnonzero(~dense)[np.argsort(terms[~dense], kind="stable")]
        self.entry, self.value = entry[by_term].astype(np.int32), value[by_term]
        self.first = np.concatenate(([0], np.cumsum(np.where(self.row < 0, has, 0))))

    def weigh(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        w = (1 + np.log(times)) * self.weight[terms]
        return w / np.sqrt((w ** 2).sum()) if len(w) else w

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every text, the numbers and cosines of up to NEIGHBOURS examples, nearest first, ties to earlier ones."""
        cosines = np.zeros((len(texts), self.blocks * BLOCK), np.float32)
        common = np.zeros((len(texts), self.common.shape[1]), np.float32)
        for k, (terms, times) in enumerate(texts):
            w, row = self.weigh(terms, times), self.row[terms]
            common[k, row[row >= 0]] = w[row >= 0]
            terms, w = terms[row < 0], w[row < 0]
            first, n = self.first[terms], self.first[terms + 1] - self.first[terms]
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            cosines[k] = np.bincount(self.entry[at], np.repeat(w, n) * self.value[at], cosines.shape[1])
        if not self.blocks:
            yield from ((np.zeros(0, np.int64), np.zeros(0)) for _ in texts)
            return
        # What the rare terms give is the least that an example has; a block whose best cannot pass the last of the nearest so far is skipped.
        least = np.partition(cosines, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]
        reach = cosines.reshape(len(texts), self.blocks, BLOCK).max(2) + common @ self.highest.T
        for block in range(self.blocks):
            own, open_ = slice(block * BLOCK, (block + 1) * BLOCK), reach[:, block] >= least - 1e-5
            cosines[open_, own] += common[open_] @ self.common[own].T
            cosines[~open_, own] = 0
        last = np.partition(cosines, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]
        for row, limit in zip(cosines, last):
            found = np.flatnonzero((row >= limit) & (row > 0))
            found = found[np.argsort(-row[found], kind="stable")[:NEIGHBOURS]]
            yield found, row[found].astype(float)

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[int]]]:
        """Share of toxic votes, drawn towards the examples' average where votes are few or far, and the examples behind it."""
        for found, cosines in self.nearest(texts):
            votes = cosines ** 4
            yield float(((votes * self.toxic[found]).sum() + self.prior * PRIOR_VOTES) / (votes.sum() + PRIOR_VOTES)), self.doc[found].tolist()


def _score(vocabulary, index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = list(index.value.scores([_known(vocabulary.value, terms, times) for _, terms, times in _counted(part.column("text"))]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                                                 names=["doc_id", "score", "evidence"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted, evidence) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) says which documents to learn from; at most MAX_EXAMPLES
    of them are used, taken evenly by a hash of their id, and none with more than EXAMPLE_TERMS
    different terms.  Inverse document frequencies come from all documents.  ``score`` is between 0
    and 1, ``predicted`` 1 from THRESHOLD on, ``evidence`` lists the nearest labelled doc_ids.  Texts
    that share no term with an example, null and empty ones among them, get the share of toxic examples.
    Labels that are null or without a document are ignored; without any, all scores are 0.
    """
    context = docs.sparkSession.sparkContext
    docs = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    chosen = (labels.filter("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    learned = (docs.join(F.broadcast(materialize(chosen)), "doc_id").select("doc_id", "toxic", "text")
               .mapInArrow(_example_terms, "doc_id long, toxic int, terms array<long>, times array<long>").toArrow().combine_chunks())
    doc, toxic = learned["doc_id"].to_numpy(), learned["toxic"].to_numpy()
    sizes = learned["terms"].combine_chunks().value_lengths().to_numpy() if len(doc) else np.zeros(0, np.int64)
    hashes, times = (learned[c].combine_chunks().flatten().to_numpy() if len(doc) else np.zeros(0, np.int64) for c in ("terms", "times"))
    vocabulary, terms = np.unique(hashes.view(np.uint64), return_inverse=True)
    telling = telling_terms(terms, np.repeat(toxic, sizes), len(vocabulary), int(toxic.sum()), int((1 - toxic).sum()))

    known = context.broadcast(vocabulary)
    counted = docs.mapInArrow(_document_frequencies(known), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term, n = counted["term"].to_numpy(), counted["n"].to_numpy()
    everywhere = np.zeros(len(vocabulary))
    everywhere[term[term >= 0]] = n[term >= 0]
    weight = (np.log((n[term < 0].sum() + 1) / (everywhere + 1)) + 1) * np.where(telling, 1, OTHER_TERMS)
    cuts = np.cumsum(sizes)[:-1]
    index = ExampleIndex(doc, toxic, list(zip(np.split(terms, cuts), np.split(times, cuts))) if len(doc) else [], weight)
    return (docs.mapInArrow(_score(known, context.broadcast(index)), "doc_id long, score double, evidence array<long>")
            .select("doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence"))
