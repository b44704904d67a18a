"""Words of whole Arrow text columns as arrays of 64-bit hashes, without a Python step per word.

White space is the six ASCII characters ``[\\x20\\x09-\\x0D]``. A word's hash is a polynomial over its
bytes, read off running sums, so its cost follows the number of bytes and not of words. Texts of
any length are worked on in segments of about a megabyte that end where a word ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# What lies between search terms: every ASCII character but letters and digits.
_NO_TERM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LINE_END = np.arange(256) == 0x0A
_BLANK = np.arange(256) == 0x20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


@dataclass
class Words:
    """Words of a text column: hashes, byte ranges in ``data``, and where each text's words begin."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.text_offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_powers: dict[int, np.ndarray] = {}


def _power(factor: int, n: int) -> np.ndarray:
    """factor ** 0 .. factor ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(factor)
    if known is None or len(known) < n:
        known = np.full(max(n, SEGMENT_BYTES + 4096), factor, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if len(known) <= 4 * SEGMENT_BYTES:
            _powers[factor] = known
    return known[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = texts.buffers()[2] if len(texts) else None
    flat = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size \
        else np.zeros(0, dtype=np.uint8)
    return flat, offsets - offsets[0]


def _odd_space_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside ASCII."""
    a, b, c = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    return (a >= 0x80) & (
        ((b == 0xC2) & ((a == 0x85) | (a == 0xA0))) | ((c == 0xE1) & ((b == 0x9A) | (b == 0xA0)))
        | ((c == 0xE2) & (b <= 0x81) & ((a <= 0x8A) | (a >= 0x9F))) | ((c == 0xE3) & (b == 0x80) & (a == 0x80)))


def _segments(data: np.ndarray, offsets: np.ndarray, size: int, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that end at a text's end or where a word of ASCII ending ends."""
    start, n = 0, len(data)
    while start < n:
        end = start + size
        if end < n:
            text_end = int(offsets[np.searchsorted(offsets, end)])
            step = 4096
            while end < text_end:
                part = data[end - 1:min(end + step, text_end)]
                found = np.flatnonzero(breaks[part[1:]] & ~breaks[part[:-1]] & (part[:-1] < 0x80))
                if len(found):
                    end += int(found[0])
                    break
                end, step = end + len(part) - 1, step * 2
            end = min(end, text_end)
        end = min(end, n)
        yield start, end
        start = end


def _cut(texts: pa.Array, values: np.ndarray, whole: bool, size: int, breaks: np.ndarray = _SPACE) -> Words:
    data, offsets = text_bytes(texts)
    hashes, starts, ends = [], [], []
    for lo, hi in _segments(data, offsets, size, breaks):
        part = data[lo:hi]
        first = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[first] = True
        edge[-1] = edge[0] = True
        space = breaks[part]
        word = ~space
        last = np.flatnonzero(word & np.append(space[1:], True) | word & edge[1:]) + 1
        if whole:
            if len(last):
                last = last[edge[last] | ~_odd_space_before(part, last)]
            edge[last] = True
            cuts = np.flatnonzero(edge)
            s, e = cuts[:-1], cuts[1:]
        else:
            before = np.empty(len(part), dtype=bool)
            before[0], before[1:] = True, space[:-1]
            s, e = np.flatnonzero(word & (before | edge[:-1])), last
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * _power(_FACTOR, len(part)), out=sums[1:])
        h = (sums[e] - sums[s]) * _power(_INVERSE, len(part) + 1)[s]
        hashes.append(mix(h + (e - s).astype(np.uint64)))
        starts.append(s + lo)
        ends.append(e + lo)
    joined = [np.concatenate(x) if x else np.zeros(0, dtype=t)
              for x, t in ((hashes, np.uint64), (starts, np.int64), (ends, np.int64))]
    return Words(data, *joined, np.searchsorted(joined[1], offsets))


def lower_words(texts: pa.Array, size: int = SEGMENT_BYTES) -> Words:
    """The words of each text; A-Z and a-z count as the same letters."""
    return _cut(texts, _LOWER_VALUES, False, size)


def words(texts: pa.Array, size: int = SEGMENT_BYTES) -> Words:
    """The words of each text as they are written."""
    return _cut(texts, _BYTE_VALUES, False, size)


def search_terms(texts: pa.Array, size: int = SEGMENT_BYTES) -> Words:
    """Runs of letters and digits, every character outside ASCII among them; A-Z and a-z are the same."""
    return _cut(texts, _LOWER_VALUES, False, size, _NO_TERM)


def lines(texts: pa.Array, size: int = SEGMENT_BYTES) -> Words:
    """The lines of each text that are not empty."""
    return _cut(texts, _BYTE_VALUES, False, size, _LINE_END)


def blank_pieces(texts: pa.Array, size: int = SEGMENT_BYTES) -> Words:
    """Like ``pieces``, but only the blank counts as white space."""
    return _cut(texts, _BYTE_VALUES, True, size, _BLANK)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]``, wherever it lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * _power(_FACTOR, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def pieces(texts: pa.Array, size: int = SEGMENT_BYTES) -> Words:
    """Each word with the white space before it, and white space at a text's end as a piece of its
    own: the pieces of a text joined are the text. Words after white space outside ASCII stay
    joined to what comes before."""
    return _cut(texts, _BYTE_VALUES, True, size)


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """The column in slices of at most ``max_bytes`` of text, or of one longer text."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
        yield texts.slice(start, end - start)
        start = end
