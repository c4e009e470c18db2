"""CRC-32 checksums of many byte strings at once, put together from those of their parts."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

_BYTES = np.arange(256, dtype=np.uint32)
_SHORT = 24  # longer words are rare, and zlib reads them one by one


@lru_cache(maxsize=1)
def _byte_table() -> np.ndarray:
    """What the low byte of the register turns into, for CRC-32's polynomial with reflected bits."""
    table = _BYTES.copy()
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


@lru_cache(maxsize=64)
def _zeros(power: int) -> np.ndarray:
    """What each byte of a checksum turns into when 2 ** power zero bytes follow it."""
    if power:
        return _through(_zeros(power - 1), _zeros(power - 1))
    crc = _BYTES << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    return _byte_table()[crc & 255] ^ (crc >> 8)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


def joined(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of first strings followed by second ones, which are ``lengths`` bytes long."""
    crc = first.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero((lengths >> power) & 1)
        crc[longer] = _through(_zeros(power), crc[longer])
    return crc ^ second


def followed_by(crc: np.ndarray, byte: int) -> np.ndarray:
    """Checksums after one more byte."""
    register = ~crc
    return ~(_byte_table()[(register & 255) ^ np.uint32(byte)] ^ (register >> 8))


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of data[start:end] for every span."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, _SHORT + 1), kind="stable")
    sizes = lengths[order]
    begin = int(np.searchsorted(-sizes, -_SHORT))
    register = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    table, at = _byte_table(), starts[order]
    for k in range(int(sizes[begin]) if begin < len(sizes) else 0):
        end = int(np.searchsorted(-sizes, -k))
        own = register[begin:end]
        register[begin:end] = table[(own & 255) ^ data[at[begin:end] + k]] ^ (own >> 8)
    out = np.empty(len(starts), np.uint32)
    out[order] = ~register
    for k in order[:begin].tolist():
        out[k] = zlib.crc32(data[starts[k]: ends[k]])
    return out
