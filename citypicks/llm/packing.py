"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypicks.operators.sizing import materialize

SEPARATOR_ID = 0
# Documents are packed in random groups of about this many pieces; a group leaves at most a few sequences underfull.
GROUP_PIECES = 20_000
# Where documents have an order, only so many neighbouring pieces are packed together, so that sequences keep to it.
RUN_PIECES = 2_000
# Underfull sequences that the exchange search compares with each other at a time.
SEARCHED_BINS = 64
# How byte-level vocabularies of this kind split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_RARE = re.compile("[^\\x00-\u024f\u2010-\u2027\u20ac]")
# The fast splitter can refuse longer texts; ids are the same either way.
_FAST_CHARACTERS = 500_000

_PIECE = "row_id long, doc_id long, piece int, start long, length long, ids_crc32 long"


class FastTokenizer:
    """The ids that a byte-level vocabulary file gives, at a fraction of its own library's time.

    tiktoken splits and merges as the file's library does.  The two could know different
    versions of Unicode, so texts with characters other than Latin letters and common marks
    go to the file's own library, and so do texts that spell out a special token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder()
        self.slow = re.compile("|".join([_RARE.pattern, *(re.escape(token.content) for token in special.values())]))
        # The file writes visible Latin-1 characters as themselves and the other bytes, in order, as characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in self.tokenizer.get_vocab().items() if i not in special}
        self.fast = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(text) > _FAST_CHARACTERS or self.slow.search(text):
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def _pieces(tokenizer_file: str, capacity: int, keep_ids: bool, order: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = FastTokenizer(tokenizer_file)
        for batch in batches:
            rows, ids, origin = [], [], []
            for number, (row, doc, text) in enumerate(zip(batch.column("row_id").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text"))):
                data = tokenizer.encode(text.as_py() or "") + SEPARATOR_ID.to_bytes(4, "little")
                total = len(data) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = data[4 * a: 4 * b]
                    rows.append((row, doc, piece, a, b - a, zlib.crc32(own)))
                    origin.append(number)
                    if keep_ids:
                        ids.append(np.frombuffer(own, "<i4"))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3])]
            columns += [batch.column(c).take(pa.array(origin, pa.int64())) for c in order]
            names = ["row_id", "doc_id", "piece", "start", "length", "ids_crc32", *order]
            if keep_ids and rows:
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids)))
                names.append("ids")
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin that has room."""
    bins, by_room, rooms = [], defaultdict(list), 0  # rooms: a bit for every free length that some bin has
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = rooms >> lengths[item]
        if fitting:
            room = lengths[item] + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        room -= lengths[item]
        by_room[room].append(number)
        rooms |= 1 << room
    return bins


def _exchange(source: list[int], target: list[int], room: int, lengths: list[int]) -> tuple[int, int, tuple[int, ...]] | None:
    """The exchange that fills ``target`` most: (gain, item given by source, items it takes back)."""
    own, options = sorted(target, key=lambda i: lengths[i]), []
    for item in source:
        size = lengths[item]
        if size <= room:
            options.append((size, item, ()))
        options += [(size - lengths[i], item, (i,)) for i in own if 0 < size - lengths[i] <= room]
        low, high = 0, len(own) - 1
        while low < high:  # walk inwards to the pairs that come back just below the given length
            gain = size - lengths[own[low]] - lengths[own[high]]
            if gain > room:
                low += 1
            else:
                if gain > 0:
                    options.append((gain, item, (own[low], own[high])))
                high -= 1
    return max(options, default=None)


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty bins by exchanges between underfull ones.

    An emptier bin gives a fuller one a document, for nothing, for a shorter one or
    for two that are shorter together.  The fuller bin gains what the other loses, so
    the sum of squared fills rises with each exchange.  The search starts with the
    SEARCHED_BINS that have most room and goes on to fuller ones when no exchange is left
    among them.  It ends when it has been through all, or when no packing could have fewer bins.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    least, alive = -(-sum(fill) // capacity), len(bins)
    start = 0
    while alive > least:
        changed = False
        roomy = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: (fill[b], b))[start: start + SEARCHED_BINS]
        if len(roomy) < 2:
            break
        for k, source in enumerate(roomy):
            for target in reversed(roomy[k + 1:]):
                while bins[source] and fill[source] <= fill[target] < capacity and (
                        found := _exchange(bins[source], bins[target], capacity - fill[target], lengths)):
                    gain, item, back = found
                    bins[source] = [i for i in bins[source] if i != item] + list(back)
                    bins[target] = [i for i in bins[target] if i not in back] + [item]
                    fill[source], fill[target], changed = fill[source] - gain, fill[target] + gain, True
            alive -= not bins[source]
        if not changed:
            start += SEARCHED_BINS // 2  # neighbouring stretches overlap
    return [b for b in bins if b]


def _pack(capacity: int, order: tuple[str, ...]):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values([*order, "row_id", "piece"], ignore_index=True)
        lengths = pieces["length"].tolist()
        sequence, offset, number = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), 0
        runs = max(1, round(len(pieces) / RUN_PIECES)) if order else 1
        for own in np.array_split(np.arange(len(pieces)), runs):
            first, sizes = int(own[0]), lengths[own[0]: own[-1] + 1]
            bins = improve(best_fit(sizes, capacity), sizes, capacity)
            if order:
                bins = sorted((sorted(items) for items in bins), key=lambda items: sum(items) / len(items))
            for items in bins:
                at = 0
                for i in items:
                    sequence[first + i], offset[first + i] = number, at
                    at += sizes[i]
                number += 1
        return pieces.assign(sequence_id=pieces["part"] * 2**32 + sequence, offset=offset).drop(columns=["part", *order])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, keep_ids: bool = False, order: tuple[str, ...] = ()) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and place every document in a sequence of at most ``capacity`` tokens.

    A document is its ids and a closing SEPARATOR_ID.  Only longer ones are cut, into
    full pieces after a first one that takes the rest.  Returns one row per piece:
    doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32
    (of its ids as little-endian unsigned 32-bit integers), sequence_id and offset;
    with ``keep_ids`` also the ids.  A sequence's pieces lie side by side from 0.  If
    columns of whole numbers are given as ``order``, sequences are made of documents near each other in
    that order, and sequence_id rises along it.

    Null and empty texts are a closing id alone.  Repeated rows are placed each; no
    rows give no sequences.  The tokenizer file must exist on every executor.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *(F.col(c).cast("long").alias(c) for c in order))
    known = _PIECE + "".join(f", {c} long" for c in order)
    pieces = materialize(rows.mapInArrow(_pieces(tokenizer_file, capacity, keep_ids, order), known + (", ids array<int>" if keep_ids else "")))
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    if order:
        dealt = pieces.drop("ids").repartitionByRange(groups, *order).withColumn("part", F.spark_partition_id().cast("long"))
    else:
        dealt = pieces.drop("ids").withColumn("part", F.pmod(F.xxhash64("row_id", "piece"), F.lit(groups)))
    placed = (dealt.groupBy("part").applyInPandas(_pack(capacity, order), _PIECE + ", sequence_id long, offset long"))
    if keep_ids:
        placed = placed.join(pieces.select("row_id", "piece", "ids"), ["row_id", "piece"])
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *(["ids"] if keep_ids else []))
