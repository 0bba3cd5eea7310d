"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Each word gets a 64-bit hash, so that word
sequences can be compared, counted and joined as numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are scanned in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20

_SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two sequences one after the other, from theirs."""
    return mix(left * _BASE + right + _STEP)


@dataclass
class Words:
    """Words of consecutive texts: byte span, hash and the text each belongs to.

    ``first`` has, for every text, the index of its first word, and one more
    entry with the number of words.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def scan_words(texts: pa.Array) -> Words:
    """Find and hash the words of every text."""
    data, offsets = text_buffers(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SEPARATORS[data], out=inside[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, start, end, np.empty(0, np.uint64), first)
    length = end - start
    powers = np.cumprod(np.full(int(length.max()), _BASE))
    letters = np.flatnonzero(inside)
    begins = np.concatenate([[0], np.cumsum(length)[:-1]])
    place = np.arange(len(letters)) - np.repeat(begins, length)
    value = _BYTE_VALUES[data[letters]]
    value *= powers[place]
    return Words(data, start, end, mix(np.add.reduceat(value, begins) + length.astype(np.uint64)), first)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive words; sequences may cross texts.

    The length doubles from one word up; the last step joins two sequences
    that overlap where the length is no power of two.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    have, out = 1, hashes
    while have < length:
        step = min(have, length - have)
        out = join_hashes(out[:-step], out[step:])
        have += step
    return out


def sequence_starts(words: Words, length: int) -> np.ndarray:
    """Index of each word at which ``length`` words of one text begin."""
    if len(words.hash) < length:
        return np.empty(0, np.int64)
    text = words.text
    return np.flatnonzero(text[: len(text) - length + 1] == text[length - 1 :])


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    _, offsets = text_buffers(batch.column(column))
    part = offsets[:-1] // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
