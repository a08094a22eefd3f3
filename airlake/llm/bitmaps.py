"""Bitmaps of 64-bit keys, built by many tasks and broadcast to all.

A bitmap has BITS bits at most, however many keys go in, so it always fits a broadcast.
A key that was put in is always found; others are found by chance, in
proportion to how full the bitmap is.  What depends on it must be checked, or
take more bits, in as many bitmaps as they need.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airlake.llm.storage import stored

#: 2**29 bits are 64 MB.
BITS = 29
#: A bitmap is put together in segments of 2**21 bits.
SEGMENT = 21
#: Bitmaps open in a worker at a time.
KEPT = 2
#: Keys that a task gathers before it passes them on.
PACKED = 500_000

SCHEMA = "segment int, places binary"


def bits_for(keys: int) -> int:
    """How many bits, as a power of two, suit so many keys: one other key in 32 to 64 is found by chance, more where BITS is too few."""
    return min(BITS, max(16, (32 * keys).bit_length()))


def place(keys: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Where a key's bit is: its upper bits."""
    return keys >> np.uint64(64 - bits)


def pack(keys: Iterable[np.ndarray], bits: int = BITS) -> Iterator[pa.RecordBatch]:
    """Arrays of keys as rows of SCHEMA, to be given to build() or build_all() with the same number of bits.  A repeated key counts again."""
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        places = np.sort(np.concatenate([np.zeros(0, np.uint64), *held]))
        held.clear()
        segments, starts = np.unique((places >> np.uint64(SEGMENT)).astype(np.int32), return_index=True)
        low = (places & np.uint64((1 << SEGMENT) - 1)).astype("<u4")
        runs = [x.tobytes() for x in np.split(low, starts[1:])] if len(low) else []
        return pa.RecordBatch.from_arrays([pa.array(segments, pa.int32()), pa.array(runs, pa.binary())], ["segment", "places"])

    for array in keys:
        held.append(place(array, bits))
        if sum(map(len, held)) >= PACKED:
            yield flush()
    yield flush()


class Bitmap:
    """A broadcast bitmap, compressed on its way: sparse ones are small.  A worker keeps the last KEPT open."""

    _open: dict[int, np.ndarray] = {}

    def __init__(self, spark: SparkSession, bits: np.ndarray):
        self.key, self.size = uuid.uuid4().int, len(bits)
        self.sent = spark.sparkContext.broadcast(pa.compress(bits, "zstd", asbytes=True))

    @property
    def value(self) -> np.ndarray:
        """The bits."""
        if self.key not in self._open:
            while len(self._open) >= KEPT:
                self._open.pop(next(iter(self._open)))
            self._open[self.key] = np.frombuffer(pa.decompress(self.sent.value, self.size, "zstd"), np.uint8)
            # A worker would keep the compressed bytes of every bitmap, too; where they are in a file, it can read them again.
            if getattr(self.sent, "_path", None):
                vars(self.sent).pop("_value", None)
        return self._open[self.key]

    def holds(self, hashes: pa.Array) -> np.ndarray:
        """Which values of a column of longs are in the bitmap; nulls aren't."""
        return found(self.value, hashes.fill_null(0).to_numpy().view(np.uint64)) & hashes.is_valid().to_numpy(zero_copy_only=False)


def build(packed: DataFrame, bits: int = BITS, least: int = 1) -> Bitmap:
    """The bitmap of the keys that pack() was given, or of those it was given at least `least` times."""
    return build_all(packed, bits, least)[0]


def build_all(packed: DataFrame, bits: int, least: int = 1) -> list[Bitmap]:
    """2**bits bits as one bitmap, or as several of BITS bits each: a key's first bits - BITS bits number its bitmap, the next BITS its place there.

    Each segment is put together by one task, batch after batch, and comes to
    the driver as a fixed number of bytes.  The driver holds one bitmap at a time.
    """

    def unite(key: tuple[Any, ...], groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SEGMENT, np.uint8)
        for group in groups:
            at, more = np.unique(np.frombuffer(b"".join(group["places"]), "<u4"), return_counts=True)
            counts[at] = np.minimum(counts[at] + more, least)
        yield pd.DataFrame({"segment": [key[0]], "bits": [np.packbits(counts >= least, bitorder="little").tobytes()]})

    united = packed.groupBy("segment").applyInPandas(unite, "segment int, bits binary")
    if bits > BITS:
        united = stored(united, "segments").orderBy("segment")
    made: list[Bitmap] = []
    whole = np.zeros(1 << (min(bits, BITS) - 3), np.uint8)
    parts, size = 1 << (BITS - SEGMENT), min(len(whole), 1 << (SEGMENT - 3))

    def finish(number: int) -> None:
        while len(made) < number:
            made.append(Bitmap(packed.sparkSession, whole))
            whole[:] = 0

    for row in united.toLocalIterator():
        finish(row.segment // parts)
        at = row.segment % parts * size
        whole[at : at + size] = np.frombuffer(row.bits, np.uint8)[:size]
    finish(1 << max(0, bits - BITS))
    return made


def found(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    at = place(keys, (8 * len(bits)).bit_length() - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def members(hashes: DataFrame, most: int) -> Bitmap:
    """The bitmap of a one-column table of `most` 64-bit hashes at most.

    With it, most rows that have no partner are spared the way to a join.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield batch.column(0).to_numpy().view(np.uint64)

    bits = bits_for(most)
    return build(hashes.mapInArrow(lambda batches: pack(keys(batches), bits), SCHEMA), bits)


def matching(df: DataFrame, column: str, bits: Bitmap, wanted: bool = True) -> DataFrame:
    """Rows whose hash in `column` is in the bitmap, or isn't; nulls aren't."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bits.holds(batch.column(column)) == wanted))

    return df.mapInArrow(run, df.schema)
