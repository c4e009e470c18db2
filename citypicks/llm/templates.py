"""Boilerplate lines, found as recurring templates.

Lines are parsed like log messages, by a tree of fixed depth: first by their number of
tokens, then by their leading tokens.  Tokens with digits are variable fields.  In each
leaf, lines that differ in few tokens from a template's first line share the template, as
long as most of its tokens, and one beyond the leading ones, are the same in all its lines.
Lines with too few constant tokens for that are compared whole, digits and all.  What
recurs across documents is boilerplate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypicks.llm.arrays import mix, signed, span_hashes, text_chunks, word_spans
from citypicks.llm.ngram_join import whole_groups
from citypicks.operators.sizing import materialize

LEADING_TOKENS = 3
# Percentage of tokens in which a line may differ from the first line of its template.
DIFFERENT_PERCENT = 30

_LINE_END = np.arange(256) == 10
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) < 58)


def _lines(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Per chunk of texts: each line's text, hash, kind and token bounds, and the tokens' hashes, 0 for variable fields.

    The kind is 2 for lines that can share a template, 1 for those compared whole, which
    have no variable fields, and 0 for those without a constant token.
    """
    for first, data, bounds in text_chunks(column):
        breaks = np.flatnonzero(_LINE_END[data]) + 1
        text = np.concatenate((np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks - 1, "right") - 1))
        starts = np.concatenate((bounds[:-1], breaks))
        order = np.lexsort((starts, text))
        text, starts = text[order], starts[order]
        begins, ends, cuts = word_spans(data, np.append(starts, len(data)))
        tokens = span_hashes(data, begins, ends) | np.uint64(1)
        digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
        size = np.diff(cuts)
        place = np.arange(len(tokens)) - np.repeat(cuts[:-1], size)
        field = digits[ends] > digits[begins]
        constant, beyond = (np.diff(np.concatenate(([0], np.cumsum(x)))[cuts]) for x in (~field, ~field & (place >= LEADING_TOKENS)))
        kind = np.where((2 * constant > size) & (beyond > 0), 2, np.minimum(constant, 1))
        tokens[field & np.repeat(kind == 2, size)] = 0
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens + place.astype(np.uint64)), dtype=np.uint64)))
        hashes = mix(sums[cuts[1:]] - sums[cuts[:-1]] + size.astype(np.uint64))
        yield first + text, hashes, kind, cuts, tokens


def _occurrences(min_documents: int):
    """Each line of a document once, with its leaf and tokens.

    Of a line in many documents of a batch, the first ``min_documents`` are enough to
    show that it recurs and where it is first; for the others it is known to go.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for text, line, kind, cuts, tokens in _lines(batch.column("text")):
                size = np.diff(cuts)
                own = np.flatnonzero(kind > 0)
                doc = ids[text[own]]
                order = np.lexsort((doc, line[own]))
                own, doc = own[order], doc[order]
                if not len(own):
                    continue
                new = np.concatenate(([True], (line[own][1:] != line[own][:-1]) | (doc[1:] != doc[:-1])))
                own, doc = own[new], doc[new]
                start = np.concatenate(([True], line[own][1:] != line[own][:-1]))
                nth = np.arange(len(own)) - np.flatnonzero(start)[np.cumsum(start) - 1]
                leaf, shared = mix(line[own] + np.uint64(1)), kind[own] == 2  # lines compared whole have a leaf each
                branch = size[own[shared]].astype(np.uint64)
                for k in range(LEADING_TOKENS):
                    branch = mix(branch + tokens[cuts[own[shared]] + k])
                leaf[shared] = branch
                short = (tokens >> np.uint64(48)).astype(np.uint16) | (tokens > 0)
                marks = [None if n >= min_documents else short[cuts[o]: cuts[o + 1]].tobytes() if s else b""
                         for o, n, s in zip(own.tolist(), nth.tolist(), shared.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(signed(leaf)), pa.array(signed(line[own])), pa.array(doc), pa.array(marks, pa.binary())],
                                                 names=["leaf", "line", "doc_id", "tokens"])
    return run


def _templates(lines: np.ndarray) -> np.ndarray:
    """The template of each of a leaf's distinct lines (rows of token marks, most frequent line first), as the number of its first line."""
    size = lines.shape[1]
    different, constant = size * DIFFERENT_PERCENT // 100, lines > 0
    # Cut into one part more than may differ, a line has a part in common with the first line of its template.
    parts = np.array_split(np.arange(LEADING_TOKENS, size), min(different, size - LEADING_TOKENS - 1) + 1)
    member, by_part = np.arange(len(lines)), defaultdict(list)
    for i, line in enumerate(lines):
        keys = [(k, line[part].tobytes()) for k, part in enumerate(parts)]
        near = np.array(sorted({t for key in keys for t in by_part.get(key, ())}), np.int64)
        if len(near):
            apart = (lines[near] != line).sum(1)
            stay = constant[near] & (lines[near] == line)
            fits = (apart <= different) & (2 * stay.sum(1) > size) & stay[:, LEADING_TOKENS:].any(1)
            if fits.any():
                k = int(np.where(fits, apart, size + 1).argmin())
                member[i], constant[near[k]] = near[k], stay[k]
                continue
        for key in keys:
            by_part[key].append(i)
    return member


def _recurring(min_documents: int):
    """(doc_id, line) of the lines to drop, from occurrences sorted by leaf, line and document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "leaf"):
            edges = np.flatnonzero(np.concatenate(([True], t["leaf"][1:] != t["leaf"][:-1], [True])))
            docs, lines = [], []
            for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if hi - lo < min_documents:
                    continue
                first = np.flatnonzero(np.concatenate(([True], t["line"][lo + 1:hi] != t["line"][lo:hi - 1])))
                times = np.diff(np.append(first, hi - lo))
                order = np.argsort(-times, kind="stable")
                member = np.zeros(len(first), np.int64)
                if len(first) > 1:
                    member[order] = _templates(np.stack([np.frombuffer(t["tokens"][lo + i], np.uint16) for i in first[order]]))
                template, doc = np.repeat(member, times), t["doc_id"][lo:hi]
                for k in np.flatnonzero(np.bincount(template) >= min_documents):
                    own = np.flatnonzero(template == k)
                    if len(np.unique(doc[own])) >= min_documents:
                        own = own[doc[own] != doc[own].min()]
                        docs.append(doc[own])
                        lines.append(t["line"][lo:hi][own])
            if docs:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(docs)), pa.array(np.concatenate(lines))], names=["doc_id", "line"])
    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines in ``dropped``, and how many lines went."""
    for batch in batches:
        texts, gone = batch.column("text").to_pylist(), [0] * batch.num_rows
        some = [i for i, d in enumerate(batch.column("dropped")) if d.is_valid]
        if some:
            own = batch.take(pa.array(some))
            for text, line, *_ in _lines(own.column("text")):
                cuts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1], [True])))
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    i = some[text[a]]
                    drop = np.isin(signed(line[a:b]), own.column("dropped")[int(text[a])].values.to_numpy())
                    texts[i] = "\n".join(x for x, d in zip(texts[i].split("\n"), drop) if not d)
                    gone[i] = int(drop.sum())
        columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in batch.schema.names if n != "dropped"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(gone, pa.int64())], names=[*(n for n in batch.schema.names if n != "dropped"), "n_dropped"])


def drop_recurring_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``docs`` (doc_id, text and any others) without lines whose template occurs in at
    least ``min_documents`` documents, and their number as n_dropped.

    The document with the smallest doc_id keeps a template's lines, so nothing is lost
    altogether.  Short lines count too, if they are equal; lines of numbers only always stay.  Null texts stay null,
    rows without doc_id stay as they are, and rows with equal doc_id count as one document.
    """
    columns = docs.drop("n_dropped", "dropped").columns
    known = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seen = materialize(known.mapInArrow(_occurrences(min_documents), "leaf long, line long, doc_id long, tokens binary"))
    found = (seen.filter("tokens is not null").repartition("leaf").sortWithinPartitions("leaf", "line", "doc_id")
             .mapInArrow(_recurring(min_documents), "doc_id long, line long"))
    dropped = (found.union(seen.filter("tokens is null").select("doc_id", "line"))
               .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))
    both = docs.select(*columns).join(dropped, "doc_id", "left").select(*columns, "dropped")
    schema = docs.select(*columns).schema.add("n_dropped", "long")
    return both.mapInArrow(_without, schema)
