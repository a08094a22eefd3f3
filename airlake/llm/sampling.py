"""Drawing documents that resemble a target collection.

Word runs of one to three words are hashed into buckets.  How much more frequent
a bucket is in the target than in the documents is its gain; a document's weight
is the sum over its runs.  A fixed random number is added to each weight, so that
taking the highest scores draws in proportion to the weights, without
replacement.  The ranks come from the radix sort in airlake.llm.radix.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm import arrays, radix, words
from airlake.llm.storage import small_batches, stored

BUCKETS = 10_000
LONGEST = 3

#: Letters, digits and all bytes of non-ASCII characters make words; A to Z fold to lower case.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _zero_bytes() -> np.ndarray:
    """[k, i, b]: what byte i of a CRC-32, having value b, becomes after k zero bytes."""
    b = np.arange(256, dtype=np.uint32)
    step = b.copy()
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    tables = [np.stack([b << np.uint32(8 * i) for i in range(4)])]
    for _ in range(255):
        tables.append(step[tables[-1] & 255] ^ (tables[-1] >> 8))
    return np.stack(tables)


_ZEROS = _zero_bytes()


def _shifted(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    """CRC-32 values carried on over `by` more bytes; XOR with those bytes' own CRC-32 gives that of the whole."""
    out = crc
    while len(by):
        k = np.minimum(by, 255)
        out = _ZEROS[k, 0, out & 255] ^ _ZEROS[k, 1, (out >> 8) & 255] ^ _ZEROS[k, 2, (out >> 16) & 255] ^ _ZEROS[k, 3, out >> 24]
        if by.max() <= 255:
            break
        by = by - k
    return out


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words in each text, text of each feature, its bucket), a block of texts at a time.

    A feature is a run of one to three words joined by one space; its bucket is
    the CRC-32 of its UTF-8 bytes modulo BUCKETS.
    """
    for row, data, offsets in words.blocks(texts):
        block = data.tobytes().translate(_WORDS)
        found: list[bytes] = []
        first = [0]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            found += block[start:end].split()
            first.append(len(found))
        crc = np.fromiter(map(zlib.crc32, found), np.uint32, len(found))
        size = np.fromiter(map(len, found), np.int64, len(found))
        spaced = _shifted(np.full(len(crc), zlib.crc32(b" "), np.uint32), size) ^ crc
        ends = np.array(first)
        owners, buckets, run = [], [], crc
        for n in range(1, LONGEST + 1):
            if n > 1:
                run = _shifted(run[:-1], size[n - 1 :] + 1) ^ spaced[n - 1 :]
            text, at = words.gram_rows(ends, n)
            owners.append(text)
            buckets.append(run[at] % BUCKETS)
        yield row, np.diff(ends), np.concatenate(owners), np.concatenate(buckets)


def feature_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, buckets in features(batch.column(0)):
                counts += np.bincount(buckets, minlength=BUCKETS)
        yield arrays.pieces(counts)

    small_batches(docs.sparkSession)
    return arrays.total(docs.select(text).mapInArrow(run, arrays.SCHEMA), np.zeros(BUCKETS, np.int64))


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed share in the target over that in the source, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in pairs])


def weighted(docs: DataFrame, gain: np.ndarray, text: str = "text", key: str = "doc_id") -> DataFrame:
    """key, n_words, n_features and weight of every document; null texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n_words, owner, buckets in features(batch.column("text")):
                size = len(n_words)
                columns = [n_words, np.bincount(owner, minlength=size), np.bincount(owner, gain[buckets], size).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(row, size), *map(pa.array, columns)], ["key", "n_words", "n_features", "weight"])

    small_batches(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = docs.select("key", *[F.lit(None).cast("long").alias(c) for c in ("n_words", "n_features", "weight")]).schema
    return docs.mapInArrow(run, schema)


def _noise(key: Column, seed: int) -> Column:
    """A Gumbel-distributed number for each key, times 1000 and rounded down; a null key counts as empty."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, text: str = "text", key: str = "doc_id") -> DataFrame:
    """key, n_features, weight, score and rank of every document.

    Of the documents with at least `least_words` words, `percent` in a hundred
    are drawn, rounded down: those with the highest scores, equal scores in order
    of the key, a null key last.  rank numbers them from 1 and is null for all
    others.  The key is a long.  Rows with equal keys are ranked on their own.
    With an empty target, weights only tell rare from common wording; an empty
    table gives an empty result.
    """
    gain = gains(feature_counts(docs, text), feature_counts(target, text))
    scored = weighted(docs, gain, text, key).withColumn("score", F.col("weight") + _noise(F.col("key"), seed))
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    able = scored.where(F.col("n_words") >= least_words)
    n, best = able.agg(F.count(F.lit(1)), F.max("score")).first()
    order = able.select("row", (F.lit(best).cast("long") - F.col("score")).alias("falling"), F.coalesce("key", F.lit(2**63 - 1)).alias("id"))
    drawn = radix.ranks(order, ["falling", "id"], "row").where(F.col("rank") <= percent * n // 100)
    return scored.join(drawn, "row", "left").select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
