"""Scoring text with a two-word language model whose counts live in a Bloom filter.

The filter stores no counts, only whether a sequence reached a level: a sequence
seen c times is entered for level 1 and for every doubling up to c.  Asking for
one level after the other until one is missing gives the count back to within a
factor of two.  The filter grows with the number of its entries, so that few
sequences are found by chance.  It goes to every worker, in bitmaps of equal
size that are opened one after the other; a sequence has all its bits in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm import bitmaps, words
from airlake.llm.storage import small_batches, stored

#: Bits set for each level of a sequence, and sequences counted together by a task.
PROBES, GATHERED = 3, 500_000
#: Bits of the filter for each one that is set, at least: fewer than (1 / SPARE)**PROBES of unseen sequences are found.
SPARE = 4
#: Tokens looked up together where a worker can't keep the whole filter open.
ASKED = 2_000_000
#: Words seen at least total / COMMON times are broadcast with exact counts: at most COMMON of them.
COMMON = 1 << 22
#: What ends a text, and stands before its first word.
END = words.constants(1, 9000)[0]

_LEVELS = words.constants(64 * PROBES, 9100).reshape(64, PROBES)


def _tokens(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a block's words with an end after each text and one before the first, and each text's first token."""
    tokens = np.concatenate([[END], np.insert(found.hashes, found.first[1:], END)])
    return tokens, found.first + np.arange(len(found.first)) + 1


def _counted(docs: DataFrame) -> DataFrame:
    """words, gram, n: how often each sequence of one or two tokens occurs in docs, which has the column text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            for n in (1, 2) if held else ():
                # The first token of each block only leads the second.
                grams = np.concatenate([t[1:] if n == 1 else words.grams(t, 2) for t in held])
                grams, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), n, np.int32)), pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))], ["words", "gram", "n"])
            held.clear()

        for batch in batches:
            for _, data, offsets in words.blocks(batch.column("text")):
                held.append(_tokens(words.split(data, offsets, lower=True))[0])
                if sum(map(len, held)) >= GATHERED:
                    yield from flush()
        yield from flush()

    return docs.select("text").mapInArrow(run, "words int, gram long, n long").groupBy("words", "gram").agg(F.sum("n").alias("n"))


def _level_keys(grams: np.ndarray, level: int, probe: int) -> np.ndarray:
    return words.mix(grams * _LEVELS[level, probe])


def _filter(counts: DataFrame) -> list[bitmaps.Bitmap]:
    """The broadcast filter of all counts (gram, n): a power of two of bitmaps, chosen by a sequence's first bits."""
    entries = counts.agg(F.sum(F.length(F.bin("n")))).first()[0] or 0
    bits = max(bitmaps.BITS, (SPARE * PROBES * entries).bit_length())
    split = bits - bitmaps.BITS
    rest = np.uint64((1 << (64 - split)) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            grams, n = batch.column("gram").to_numpy().view(np.uint64), batch.column("n").to_numpy()
            for level in range(63):
                grams, n = grams[n >= 1 << level], n[n >= 1 << level]
                if not len(grams):
                    break
                yield from ((grams & ~rest) | (_level_keys(grams, level, p) >> np.uint64(split)) for p in range(PROBES))

    return bitmaps.build_all(counts.select("gram", "n").mapInArrow(lambda b: bitmaps.pack(run(b), bits), bitmaps.SCHEMA), bits)


def recalled(held: list[bitmaps.Bitmap], grams: np.ndarray) -> np.ndarray:
    """The count of each sequence, rounded down to a power of two; 0 if it isn't held."""
    counts = np.zeros(len(grams))
    # Two shifts: a single one by 64 bits is undefined.
    number = (grams >> np.uint64(1)) >> np.uint64(64 - len(held).bit_length())
    for i, bitmap in enumerate(held):
        asked = np.flatnonzero(number == i)
        for level in range(63):
            for probe in range(PROBES if len(asked) else 0):
                asked = asked[bitmaps.found(bitmap.value, _level_keys(grams[asked], level, probe))]
            if not len(asked):
                break
            counts[asked] = 1 << level
    return counts


def score(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """key, training, n_tokens, n_known, train_tokens, base_score and score of every row.

    The model learns from the rows where `training` holds; null counts as false.
    Tokens are words, A to Z in lower case, and an end after each text; a null or
    empty text is one end.  Both scores are base-10 logarithms of the text's
    probability: base_score by single tokens with add-one smoothing, exactly;
    score by all pairs of tokens seen, too.  The rest of the probability goes to
    single tokens: the share of tokens whose pair occurs once, which is how often
    new text shows an unseen pair.  n_known counts the tokens that occur in training rows.
    Without any training rows, both are what smoothing alone gives.  Rows with
    null or equal keys are scored one by one.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    counts = stored(_counted(docs.where("training")), "counts")
    single = counts.where("words = 1").select("gram", "n")
    total, distinct = single.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    seldom = counts.where("words = 2").agg(F.sum(F.when(F.col("n") == 1, F.col("n"))) / F.sum("n")).first()[0]
    unseen = min(max(seldom or 0.0, 0.01), 1.0) if total else 1.0
    common = single.where(F.col("n") * COMMON >= total).toPandas().sort_values("gram")
    spark = docs.sparkSession
    exact = spark.sparkContext.broadcast((common["gram"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))
    # Single words below the exact table, and pairs.
    held = _filter(counts.where((F.col("words") == 2) | (F.col("n") * COMMON < total)))
    space = total + distinct + 1

    together = 1 if len(held) <= bitmaps.KEPT else ASKED

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]]:
        """Lists of blocks (rows, tokens, first) with `together` tokens or more."""
        blocks = []
        for batch in batches:
            for row, data, offsets in words.blocks(batch.column("text")):
                tokens, first = _tokens(words.split(data, offsets, lower=True))
                blocks.append((batch.select(["row", "key", "training"]).slice(row, len(offsets) - 1), tokens, first))
                if sum(len(b[1]) for b in blocks) >= together:
                    yield blocks
                    blocks = []
        if blocks:
            yield blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, numbers = exact.value
        for blocks in gathered(batches):
            places = [np.minimum(np.searchsorted(grams, tokens.view(np.int64)), max(len(grams) - 1, 0)) for _, tokens, _ in blocks]
            knowns = [grams[at] == tokens.view(np.int64) if len(grams) else np.zeros(len(tokens), bool) for at, (_, tokens, _) in zip(places, blocks)]
            asked = [x for known, (_, tokens, _) in zip(knowns, blocks) for x in (tokens[~known], words.grams(tokens, 2))]
            counts = iter(np.split(recalled(held, np.concatenate(asked)), np.cumsum([len(x) for x in asked])[:-1]))
            for at, known, (part, tokens, first) in zip(places, knowns, blocks):
                single = np.where(known, numbers[at], 0).astype(float) if len(grams) else np.zeros(len(tokens))
                base = np.where(known, np.log10((single + 1) / space), 0)
                single[~known] = next(counts)
                pairs = np.minimum(next(counts), single[:-1])
                after = unseen * (single[1:] + 1) / space + (1 - unseen) * pairs / np.maximum(single[:-1], 1)
                # Only rare words still need their exact counts, once for each text.
                text = np.repeat(np.arange(len(part)), np.diff(first))
                rare, word = words.distinct_rows(text[~known[1:]], tokens[1:][~known[1:]])
                times = _times(text[~known[1:]], tokens[1:][~known[1:]])
                ends = pa.array(np.searchsorted(rare, np.arange(len(part) + 1)).astype(np.int32))
                sums = [np.add.reduceat(x, first[:-1] - 1) for x in (known[1:].astype(np.int64), base[1:], np.log10(after))]
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (word.view(np.int64), times)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.diff(first)), *map(pa.array, sums), *lists],
                    ["row", "key", "training", "n_tokens", "known", "base", "score", "words", "times"],
                )

    kinds = {"n_tokens": "long", "known": "long", "base": "double", "score": "double", "words": "array<long>", "times": "array<long>"}
    schema = docs.select("row", "key", "training", *[F.lit(None).cast(t).alias(c) for c, t in kinds.items()]).schema
    scored = stored(docs.mapInArrow(run, schema), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row", F.col("x.words").alias("gram"), F.col("x.times").alias("times"))
    rare = rare.join(single.where(F.col("n") * COMMON < total), "gram", "left")
    each = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(space))
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more_known"), F.sum(F.col("times") * each).alias("more_base"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "training", "n_tokens", (F.col("known") + zero("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + zero("more_base")).alias("base_score"), "score",
    )


def _times(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each pair that distinct_rows() returns occurs, in its order."""
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])
    return np.diff(np.append(np.flatnonzero(new), len(text)))
