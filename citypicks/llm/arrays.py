"""Vectorised hashing of the words in a batch of texts, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(64)], np.uint64)
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every span, in time linear in the data."""
    n = len(data)
    up, down = _powers(1 << max(20, int(n).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * down[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * up[starts] + (ends - starts).astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps that hold several copies of each text."""
    for batch in batches:
        for start in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(start, rows)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, text bounds) for runs of whole texts of about ``limit`` bytes; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first]
        first = last


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes, null as empty ones, for joins that shuffle them."""
    writer = zstandard.ZstdCompressor(level=3)
    for batch in slices(batches):
        data = [writer.compress(t.as_buffer() if t.is_valid else b"") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], names=["doc_id", "data"])


def unpack_texts(column: pa.Array) -> pa.Array:
    reader = zstandard.ZstdDecompressor()
    return pa.array([reader.decompress(x) for x in column.to_pylist()], pa.large_binary()).cast(pa.large_string())


def word_spans(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a chunk, and where each text's words begin in those lists.

    ``separator`` says for every byte value whether it stands between words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    inner = bounds[1:-1]
    begins[inner] = inside[inner]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    inner = inner[inner > 0]
    stops[inner] = inside[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, bounds)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its runs of ``words`` words.

    A-Z count as a-z.  A text with fewer words gives its whole word sequence as
    one shingle, a text without words gives none.
    """
    for _, data, bounds in text_chunks(column):
        data = _LOWER[data]
        starts, ends, first = word_spans(data, bounds)
        hashes = span_hashes(data, starts, ends)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs += hashes[k: k + len(runs)] * _STEPS[k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                own = np.sort(runs[a: b - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                yield mix((hashes[a:b] * _STEPS[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return np.ascontiguousarray(x).view(np.int64)
