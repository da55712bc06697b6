"""Whole-batch text handling for Arrow tasks: words and hashes as NumPy arrays over the raw UTF-8 bytes.

A batch of texts is one byte buffer plus offsets. Words are maximal runs of bytes other than
space and ``\\t``..``\\r``; they never cross texts. Word hashes are 64-bit polynomial hashes
with a final mix, so equal words hash equally in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n, grown on demand and kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Finalizing bit mix of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LETTER = mix64(np.arange(1, 257, dtype=np.uint64))
_LETTER_LOWER = _LETTER.copy()
_LETTER_LOWER[0x41:0x5B] = _LETTER[0x61:0x7B]


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text (one text at least)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset of each text in them (null counts as empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def prefix_hashes(raw: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` turns differences into hashes of byte ranges."""
    out = np.zeros(len(raw) + 1, dtype=np.uint64)
    letters = (_LETTER_LOWER if lower else _LETTER)[raw]
    letters *= _power_table(_BASE, len(raw))
    np.cumsum(letters, out=out[1:])
    return out


def running_hashes(values: np.ndarray) -> np.ndarray:
    """Running hash of a sequence of 64-bit values, for ``span_hashes`` over ranges of them."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent hash of each byte range [start, end)."""
    back = _power_table(_INVERSE, len(prefix))
    return mix64((prefix[ends] - prefix[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (plus the total)."""
    if not len(raw):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    space = SPACE[raw]
    before = np.empty(len(raw), dtype=bool)
    before[0] = True
    before[1:] = space[:-1]
    inner = offsets[:-1][offsets[:-1] < len(raw)]
    before[inner] = True
    after = np.empty(len(raw), dtype=bool)
    after[-1] = True
    after[:-1] = space[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start+1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
