"""Byte-level BPE in linear time, by longest matches and compatible neighbours.

A row of tokens is what merging by rank makes of a text exactly if every two
neighbours are what merging makes of their joined bytes.  So the encoder takes
the longest token at each place, steps back where it doesn't fit the token
before it, and never tries a place twice.  Bytes are mapped to Latin-1
characters, which an Aho-Corasick automaton can search.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.storage import small_batches

#: How texts are cut before encoding; no token crosses a cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces remembered by a task, and the longest piece worth remembering.
REMEMBERED, REMEMBERED_CHARS = 600_000, 40


def merge_by_rank(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Plain BPE: merge the neighbours of lowest joint rank, leftmost first, until none is left."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank > len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class Codec:
    """Encoder and decoder for one table of ranks, given as the lines of a .tiktoken file."""

    def __init__(self, table: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        in_order = [self.tokens.get(rank, b"") for rank in range(max(self.tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.size = np.array([len(token) for token in in_order])
        self.start = np.cumsum(self.size) - self.size
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.fits = cache(self._fits)

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side; left -1 is the start of a piece."""
        before = [] if left < 0 else [left]
        return merge_by_rank(b"".join(self.tokens[t] for t in [*before, right]), self.ranks) == [*before, right]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        choices: list[list[tuple[int, int]]] = [[] for _ in piece]
        for last, (size, rank) in self.automaton.iter(piece.decode("latin-1")):
            choices[last - size + 1].append((size, rank))  # shorter tokens end sooner: the longest is last
        out: list[tuple[int, int]] = []
        at, seen = 0, bytearray(len(piece) + 1)
        while at < len(piece):
            left = out[-1][1] if out else -1
            while choices[at]:
                size, rank = choices[at].pop()
                if not seen[at + size] and self.fits(left, rank):
                    out.append((at, rank))
                    at += size
                    break
            else:
                seen[at] = 1
                at, _ = out.pop()
        return [rank for _, rank in out]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        known, out = self.known, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.encode_piece(piece.encode())
                ids = struct.pack(f"<{len(ids)}I", *ids)
                if len(piece) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        size = self.size[tokens]
        shift = self.start[tokens] - (np.cumsum(size) - size)
        return self.bytes[np.arange(size.sum()) + np.repeat(shift, size)].tobytes()


@cache
def _codec(table: bytes) -> Codec:
    return Codec(table)


def _table(spark: SparkSession, ranks_file: str):
    with open(ranks_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """docs with a binary column of each whole text's token ids, 4 bytes each, little-endian.

    A null text counts as empty and has no ids.  Nothing in a text is taken as a
    special token.  A column already named like `ids` is replaced.  The ranks
    file is read on the driver: a vocabulary, which doesn't grow with the data.
    """
    small_batches(docs.sparkSession)
    table = _table(docs.sparkSession, ranks_file)

    @F.pandas_udf("binary")
    def run(texts):
        codec = _codec(table.value)
        return texts.map(lambda t: codec.encode(t or ""))

    return docs.withColumn(ids, run(F.coalesce(F.col(text), F.lit(""))))


def decode(encoded: DataFrame, ranks_file: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """encoded with a binary column of the UTF-8 text that the ids stand for; null ids give no bytes."""
    table = _table(encoded.sparkSession, ranks_file)

    @F.pandas_udf("binary")
    def run(rows):
        codec = _codec(table.value)
        return rows.map(lambda x: codec.decode(x or b""))

    return encoded.withColumn(data, run(F.coalesce(F.col(ids), F.lit(b""))))
