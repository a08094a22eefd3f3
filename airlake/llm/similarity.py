"""Documents linked by the Jaccard similarity of their word n-grams.

Each distinct set of n-grams gets a hashed bitmap signature and enters tiles:
sets of comparable size that agree in some of their least hashes.  Sets that
meet in a tile are compared, first by their bitmaps, whose differing bits bound
the overlap from above, then by intersecting their sorted hashes.  A tile's
members are compared with its first member, and after that only those that this
has not connected; so a tile full of copies costs as many comparisons as it has
members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import bitmaps, words
from airlake.llm.components import connected
from airlake.llm.storage import passing_tables, small_batches, stored

#: Least hashes that make a tile, and tiles for each set: sets with a similarity of 0.75
#: meet in at least one with a probability of 1 - 1e-8, and more similar ones more surely.
ROWS, TILES = 4, 48
SIGNATURE_BITS = 1024


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, first, hashes): the ascending distinct n-gram hashes of each row's text, row i's from first[i] on."""
    for batch in batches:
        for row, data, offsets in words.blocks(batch.column("text")):
            found = words.split(data, offsets, lower=True)
            text, at = words.gram_rows(found.first, n)
            keys = [words.grams(found.hashes, n)[at]] if len(at) else []
            texts = [text]
            for m in range(1, n):  # a shorter text is one n-gram as a whole
                short = np.flatnonzero(found.counts() == m)
                if len(short):
                    texts.append(short)
                    keys.append(words.grams(found.hashes, m)[found.first[short]])
            text, keys = words.distinct_rows(np.concatenate(texts), np.concatenate([np.zeros(0, np.uint64), *keys]))
            yield batch.slice(row, len(offsets) - 1), np.searchsorted(text, np.arange(len(offsets))), keys


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64)))


def signatures(first: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A row of bits for each set, with one set for each of its hashes."""
    bits = np.zeros((len(first) - 1, SIGNATURE_BITS), bool)
    bits[np.repeat(np.arange(len(first) - 1), np.diff(first)), keys % np.uint64(SIGNATURE_BITS)] = True
    return np.packbits(bits, axis=1)


def tiles(first: np.ndarray, keys: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(set, tile): where each non-empty set meets others of comparable size.

    Size bands are powers of four.  A set that could be similar to one of the
    next band enters that band, too.
    """
    full = np.flatnonzero(np.diff(first))
    sizes = np.diff(first)[full]
    groups = np.zeros((len(full), TILES), np.uint64)
    for i, factor in enumerate(words.constants(ROWS * TILES, 5000)):
        low = np.minimum.reduceat(keys * factor, first[:-1][full]) if len(full) else np.zeros(0, np.uint64)
        groups[:, i // ROWS] = words.mix(groups[:, i // ROWS] + low + np.uint64(i))
    bands = [np.log2(x).astype(np.int64) // 2 for x in (sizes, np.floor(sizes / least + 1e-9))]
    sets, out = [], []
    for number, band in enumerate(bands):
        new = np.ones(len(full), bool) if number == 0 else band != bands[0]
        sets.append(np.repeat(full[new], TILES))
        out.append(words.mix(groups[new] + (band[new, None] * 1_000_003).astype(np.uint64)).ravel())
    return np.concatenate(sets), np.concatenate(out)


def _overlap_bound(pairs: DataFrame, least: float) -> DataFrame:
    """Those pairs (size_a, size_b, bits_a, bits_b) whose overlap can be large enough, by size and by differing bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (batch.column(c).flatten().to_numpy().view(np.uint64).reshape(len(batch), -1) for c in ("bits_a", "bits_b"))
                size = sum(batch.column(c).to_numpy().astype(np.int64) for c in ("size_a", "size_b"))
                most = (size - np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)) // 2
                yield batch.filter(pa.array(most >= least * (size - most) - 1e-9)).select(["a", "b"])

    near = (F.least("size_a", "size_b") >= least * F.greatest("size_a", "size_b") - 1e-9) & (F.col("a") != F.col("b"))
    return pairs.where(near).mapInArrow(run, pairs.select("a", "b").schema)


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, least: float) -> DataFrame:
    """Those pairs (a, b) of keys whose sets are similar enough, found exactly."""
    facts = sets.select("key", "size", "bits")
    for side in "ab":
        pairs = pairs.join(facts.toDF(side, f"size_{side}", f"bits_{side}"), side)
    pairs = stored(_overlap_bound(pairs, least), "candidates")

    # Only texts that have a candidate, and a few by chance, are split again and moved.
    wanted = bitmaps.members(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().select(F.xxhash64("key")), 2 * pairs.count())

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(pa.array(wanted.holds(batch.column("hash")))) for batch in batches)
        for rows, first, hashes in _sets(chosen, n):
            yield pa.RecordBatch.from_arrays([rows.column("key"), _lists(hashes, first)], ["key", "grams"])

    schema = docs.select("key", F.lit(None).cast("array<long>").alias("grams")).schema
    hashed = docs.where("key is not null").withColumn("hash", F.xxhash64("key"))
    grams = stored(hashed.mapInArrow(arrays, schema), "grams")

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column("grams_a"), batch.column("grams_b"))):
                x, y = x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64)
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = np.count_nonzero(x[at] == y)
                keep[i] = both >= least * (len(x) + len(y) - both) - 1e-9
            yield batch.filter(pa.array(keep)).select(["a", "b"])

    pairs = pairs.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b")
    return stored(pairs.mapInArrow(intersect, pairs.select("a", "b").schema), "similar")


def near_duplicates(docs: DataFrame, n: int = 5, least: float = 0.75, text: str = "text", key: str = "doc_id") -> DataFrame:
    """key, n_shingles and component_id of every document.

    Two documents are linked if their sets of n-word sequences, A to Z in lower
    case, have a Jaccard similarity of `least` or more; component_id is the
    smallest key that links lead to.  A text of fewer than n words is one
    sequence.  A null or wordless text has none, is linked with nothing and has
    its own key as component_id.  So has a row with a null key, whose
    component_id is null.  Keys should be distinct; rows with equal keys each
    give a row.
    """
    small_batches(docs.sparkSession)
    with passing_tables(docs.sparkSession):
        found = stored(_classes(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), n, least), "classes", lasting=True)
    return found.withColumnRenamed("key", key)


def _classes(docs: DataFrame, n: int, least: float) -> DataFrame:
    """near_duplicates() of documents (key, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, first, hashes in _sets(batches, n):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(hashes), dtype=np.uint64)])
            sets = words.mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
            owner, tile = tiles(first, hashes, least)
            order = np.argsort(owner, kind="stable")
            bits = signatures(first, hashes).view(np.int64)
            bits = _lists(bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(np.diff(first)), pa.array(sets.view(np.int64)), bits, _lists(tile[order], np.searchsorted(owner[order], np.arange(len(first))))],
                ["key", "size", "set_id", "bits", "tiles"],
            )

    schema = docs.select("key", *[F.lit(None).cast(t).alias(c) for c, t in [("size", "long"), ("set_id", "long"), ("bits", "array<long>"), ("tiles", "array<long>")]]).schema
    described = stored(docs.mapInArrow(describe, schema), "described")
    # Equal sets go on as one, under their smallest key.
    sets = described.where("size > 0 and key is not null").groupBy("set_id").agg(F.min(F.struct("key", "size", "bits", "tiles")).alias("x"))
    sets = stored(sets.select("set_id", "x.*"), "sets")

    entries = sets.select("key", F.explode("tiles").alias("tile"))
    heads = entries.groupBy("tile").agg(F.min("key").alias("head"), F.max("key").alias("last")).where("head < last").drop("last")
    entries = stored(entries.join(stored(heads, "heads"), "tile"), "entries")
    tested = stored(entries.where("head < key").select(F.col("head").alias("a"), F.col("key").alias("b")).distinct(), "pairs")
    links = verified(tested, sets, docs, n, least)

    # Members that their tile's first member has not connected meet all others of the tile, unless connected by now.
    known = stored(connected(links), "known")
    names = known.toDF("key", "name")
    entries = entries.join(names, "key", "left").withColumn("name", F.coalesce("name", "key"))
    entries = entries.join(known.toDF("head", "head_name"), "head", "left").withColumn("head_name", F.coalesce("head_name", "head"))
    entries = stored(entries, "named")
    entries = entries.join(sets.select("key", "size", "bits", "tiles"), "key")
    side = lambda c: ["tile", *[F.col(x).alias(f"{c}_{x}") for x in ("key", "name", "size", "bits", "tiles")]]
    apart, others = entries.where("name != head_name").select(*side("x")), entries.where("key != head").select(*side("y"))
    # The bound is part of the join, so only pairs that can be similar come out of it.
    unlike = F.aggregate(F.zip_with("x_bits", "y_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, x: a + x)
    both = F.col("x_size") + F.col("y_size")
    able = (F.col("x_name") != F.col("y_name")) & ((both - unlike) / 2 >= least * (both + unlike) / 2 - 1e-9)
    # Two sets that meet in many tiles are compared in the least of them only.  One of the two is apart there as well,
    # as their names differ; if the other is that tile's head, the pair has been tested.
    once = F.array_min(F.array_intersect("x_tiles", "y_tiles")) == F.col("p.tile")
    more = apart.alias("p").join(others.alias("q"), (F.col("p.tile") == F.col("q.tile")) & able & once)
    more = more.select(F.col("x_key").alias("x"), F.col("y_key").alias("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    more = stored(more.join(tested, ["a", "b"], "left_anti"), "pairs")
    if not more.isEmpty():
        known = stored(connected(links.union(verified(more, sets, docs, n, least))), "known")

    classes = stored(sets.select("set_id", "key").join(known.toDF("key", "name"), "key", "left").select("set_id", F.coalesce("name", "key").alias("component")), "classes")
    found = described.select("key", "size", F.when(F.col("size") > 0, F.col("set_id")).alias("set_id")).join(classes, "set_id", "left")
    own = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return found.select("key", F.col("size").alias("n_shingles"), own.alias("component_id"))
