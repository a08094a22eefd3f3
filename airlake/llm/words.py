"""Words, word hashes and n-gram hashes of whole text columns, vectorised over Arrow buffers.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return.  Nothing is decoded: UTF-8 keeps those six
bytes for themselves.  Hashes have 64 bits and depend on the words alone, so
they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer single text is still handled whole.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """The words of consecutive texts, in order."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    start: np.ndarray  # byte where each word starts, counted from the first text's start
    end: np.ndarray  # byte after each word's last
    offsets: np.ndarray  # byte where each text starts, and the total length

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int = 0) -> np.ndarray:
    """n fixed odd multipliers."""
    return mix(np.arange(1 + seed, n + 1 + seed, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


_BYTES = constants(256, 1000)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text offsets) of runs of texts with about block_bytes each; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def split(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of one block; lower folds the letters A to Z."""
    inside = np.ones(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    inside[-1] = False
    begins, ends = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    begins[1:] &= ~inside[:-2]
    full = offsets[:-1] < offsets[1:]
    at, to = offsets[:-1][full], offsets[1:][full] - 1
    begins[at], ends[to] = inside[at], inside[to]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _BYTES)[data] * up, out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start]) if len(start) else np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(start, offsets), start, end, offsets)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n words in a row, also where they run on into the next text."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for j, factor in enumerate(constants(n)):
        out += hashes[j : len(hashes) - n + 1 + j] * factor
    return mix(out)


def gram_rows(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) of the first word of every n-gram that lies within one text."""
    room = np.maximum(np.diff(first) - n + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    shift = np.cumsum(room) - room
    return text, np.arange(len(text)) - np.repeat(shift, room) + np.repeat(first[:-1], room)


def joined(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.StringArray:
    """Each text's kept words, joined by one space."""
    start, size = words.start[keep], words.end[keep] - words.start[keep] + 1
    ends = np.cumsum(size)
    padded = np.append(data, np.uint8(32))
    out = padded[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]
    out[ends - 1] = 32
    kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
    to = np.concatenate([[0], ends])[kept]
    full = np.diff(to) > 0
    out = np.delete(out, to[1:][full] - 1)
    to -= np.concatenate([[0], np.cumsum(full)])
    return pa.StringArray.from_buffers(len(full), pa.py_buffer(to.astype(np.int32)), pa.py_buffer(out))


def distinct_rows(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of text number and key, ordered by text and then key."""
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])
    return text[new], keys[new]
