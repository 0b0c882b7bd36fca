"""Words and n-grams of Arrow text columns as NumPy arrays.

Operators of this package read whole texts inside Arrow batches. A word is a
run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. All of these are single bytes in UTF-8, so words are
found on the raw bytes. Words and word sequences are compared by 64-bit
fingerprints: for a billion different sequences the chance that any two of
one group of a thousand share a fingerprint is below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BREAKS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 22
HASH_BYTES = 1 << 16
BASE = 0x9E3779B97F4A7C13
STEP = 0xD6E8FEB86659FD93

_breaks = np.zeros(256, bool)
_breaks[list(WORD_BREAKS)] = True
_byte_codes = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_folded_codes = _byte_codes.copy()
_folded_codes[65:91] = _byte_codes[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_up = _powers(BASE, HASH_BYTES)
_down = _powers(pow(BASE, -1, 1 << 64), HASH_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a group."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xC2B2AE3D27D4EB4F)
    values ^= values >> np.uint64(29)
    return values


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` text bytes each; a longer text stays whole."""
    _, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(row + 1, end), len(texts))
        yield row, end
        row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and where each text starts; nulls are empty."""
    column = column.cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (with the total at the end)."""
    inside = np.append(~_breaks[data], False)
    before = np.append(False, inside[:-1])
    border = np.zeros(len(inside), bool)
    border[offsets] = True
    starts = np.flatnonzero(inside & (~before | border))
    ends = np.flatnonzero(before & (~inside | border))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A fingerprint of each word; with ``fold_case``, A-Z count as a-z."""
    codes = _folded_codes if fold_case else _byte_codes
    found = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        first = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, first + HASH_BYTES, "right")))
        size = int(ends[high - 1] - first)
        up, down = (_up, _down) if size <= HASH_BYTES else (_powers(BASE, size), _down)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[first:first + size]] * up[:size], out=sums[1:])
        found[low:high] = (sums[ends[low:high] - first] - sums[starts[low:high] - first]) * down[starts[low:high] - first]
        low = high
    return mix(found)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of every run of ``length`` words; runs across texts are the caller's to leave out."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    factor = 1
    for place in range(length):
        total += words[place:place + count] * np.uint64(factor)
        factor = factor * STEP % (1 << 64)
    return mix(total)


def gram_buckets(data: np.ndarray, offsets: np.ndarray, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket (below 2**bits) of every run of ``length`` bytes inside a text, and where each text's runs start."""
    grams = np.zeros(len(data), np.uint32)
    padded = np.concatenate([data, np.zeros(length - 1, np.uint8)])
    for place in range(length):
        grams = grams * np.uint32(0x01000193) + padded[place:place + len(data)]
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x9E3779B1)
    inside = np.ones(len(data), bool)
    for back in range(1, length):
        inside[np.maximum(offsets[1:] - back, 0)[offsets[1:] > 0]] = False
    counts = np.maximum(np.diff(offsets) - (length - 1), 0)
    return (grams >> np.uint32(32 - bits))[inside], np.append(0, np.cumsum(counts))


def text_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; zero for empty ranges."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64))
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0, dtype=sums.dtype)
    return sums
