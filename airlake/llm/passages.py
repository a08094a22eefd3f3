"""Removing passages that an earlier document holds already.

A passage is repeated where `least` words in a row also stand in a document with
a smaller key.  Half as many words make a block: whatever the repeat, it covers
one of the blocks that follow each other in the earlier document without
overlap.  Those blocks are the anchors.  Every document's rolling windows are
looked up among them; around hits, and only there, whole windows are compared by
their 64-bit hashes, and those found make up the full length of the repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import bitmaps, words
from airlake.llm.storage import small_batches, stored


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, words.Words]]:
    for batch in batches:
        for row, data, offsets in words.blocks(batch.column("text")):
            yield batch.slice(row, len(offsets) - 1), data, words.split(data, offsets)


def _pairs(first: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, key) of every run of n words."""
    text, at = words.gram_rows(first, n)
    return text, at, words.grams(hashes, n)[at] if len(at) else np.zeros(0, np.uint64)


def whole_copies(docs: DataFrame) -> Callable[[pa.RecordBatch], np.ndarray]:
    """A test for rows of docs (key, text, hash) whose whole text a smaller key has, too.

    It holds for copies only.  It may miss a few, which are then treated like any
    other document.  One bitmap has the copies, a second one the other rows that
    are in the first by chance.
    """
    texts = stored(docs.where("hash is not null").select("key", "hash", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")), "texts")
    firsts = stored(texts.groupBy("a", "b").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last"), "firsts")
    copies = stored(texts.join(firsts, ["a", "b"]).where("first < key").select("key", "hash"), "copies")
    in_copies = bitmaps.members(copies.select("hash"), copies.count())
    chance = stored(bitmaps.matching(texts.select("key", "hash"), "hash", in_copies).join(copies.select("key"), "key", "left_anti"), "chance")
    by_chance = bitmaps.members(chance.select("hash"), chance.count())

    def test(batch: pa.RecordBatch) -> np.ndarray:
        sure = in_copies.holds(batch.column("hash"))
        return sure & ~by_chance.holds(batch.column("hash")) if sure.any() else sure

    return test


def repeated_windows(docs: DataFrame, least: int, is_copy: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """key, window: hashes of the document's windows of `least` words that start in one with a smaller key, too.

    Copies of whole documents add nothing that the first of them doesn't have and are passed over.

    docs has the columns key, text and hash.
    """
    block = (least + 1) // 2
    # A word takes about six bytes.
    bits = bitmaps.bits_for((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * block))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.filter(pa.array(~is_copy(batch))) for batch in batches)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, _, found in _blocks(batches):
            text, at, keys = _pairs(found.first, found.hashes, block)
            yield keys[(at - found.first[text]) % block == 0]

    index = bitmaps.build(docs.mapInArrow(lambda b: bitmaps.pack(anchors(b), bits), bitmaps.SCHEMA), bits)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, _, found in _blocks(distinct(batches)):
            text, _, keys = _pairs(found.first, found.hashes, block)
            hit = bitmaps.found(index.value, keys)
            yield words.distinct_rows(text[hit], keys[hit])[1]

    # Anchors met in two documents; chance hits are sorted out below.
    shared = bitmaps.build(docs.mapInArrow(lambda b: bitmaps.pack(probes(b), bits), bitmaps.SCHEMA), bits, least=2)

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found in _blocks(distinct(batches)):
            text, at, keys = _pairs(found.first, found.hashes, least)
            # A repeated window also covers a block of this document, which the other one must hold.
            own = at + (found.first[text] - at) % block
            hit = np.zeros(len(found.hashes), bool)
            blocks = np.unique(own)
            hit[blocks] = bitmaps.found(shared.value, words.grams(found.hashes, block)[blocks]) if len(blocks) else False
            near = hit[own]
            text, keys = words.distinct_rows(text[near], keys[near])
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text)), pa.array(keys.view(np.int64))], ["key", "window"])

    windows = docs.mapInArrow(extended, docs.select("key", F.lit(0).cast("long").alias("window")).schema)
    windows = stored(windows, "windows")
    holders = windows.groupBy("window").agg(F.min("key").alias("holder"), F.max("key").alias("last")).where("holder < last").drop("last")
    # Stored, so that a window in a third of all documents is split over tasks when joined.
    return windows.join(stored(holders, "holders"), "window").where("holder < key").select("key", "window")


def remove_repeats(docs: DataFrame, least: int = 13, text: str = "text", key: str = "doc_id") -> DataFrame:
    """key, text, n_words and n_removed: every document without the words of repeated passages.

    Words are runs of characters other than ASCII white space; those kept are
    joined by one space.  The smallest key that holds a passage keeps it, and
    rows with equal keys never count as each other's repeats.  Passages are
    judged on the input.  A null text has no words; rows with a null key keep
    all of theirs.  An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    docs = docs.withColumn("hash", F.when(F.col("key").isNotNull(), F.xxhash64("key")))
    is_copy = whole_copies(docs)
    repeats = stored(repeated_windows(docs.where("key is not null"), least, is_copy).groupBy("key").agg(F.collect_list("window").alias("windows")), "repeats")

    # Only texts that lose something, and a few by chance, are moved to meet their repeats.
    touched = bitmaps.members(repeats.select(F.xxhash64("key")), repeats.count())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, found in _blocks(batches):
            covered = np.zeros(len(found.hashes) + 1, np.int64)
            windows = part.column("windows")
            for i in np.flatnonzero(windows.is_valid().to_numpy(zero_copy_only=False)):
                start, end = found.first[i], found.first[i + 1]
                keys = words.grams(found.hashes[start:end], least).view(np.int64)
                hit = start + np.flatnonzero(np.isin(keys, windows[int(i)].values.to_numpy()))
                np.add.at(covered, hit, 1)
                np.add.at(covered, hit + least, -1)
            for i in np.flatnonzero(is_copy(part) & (found.counts() >= least)) if "hash" in part.schema.names else []:
                covered[found.first[i]] += 1
                covered[found.first[i + 1]] -= 1
            keep = np.cumsum(covered[:-1]) == 0
            left = np.diff(np.concatenate([[0], np.cumsum(keep)])[found.first])
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), words.joined(data, found, keep), pa.array(found.counts()), pa.array(found.counts() - left)], ["key", "text", "n_words", "n_removed"]
            )

    def cut_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut(batch.filter(pa.array(~touched.holds(batch.column("hash")))) for batch in batches)

    schema = docs.select("key", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    alone = docs.withColumn("windows", F.lit(None).cast("array<long>")).mapInArrow(cut_alone, schema)
    met = bitmaps.matching(docs, "hash", touched).join(repeats, "key", "left").mapInArrow(cut, schema)
    return alone.unionByName(met).withColumnRenamed("key", key).withColumnRenamed("text", text)
