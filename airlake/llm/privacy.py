"""Finding personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and telephone numbers are found by their
form.  A corpus can also reveal them indirectly: a word that hardly occurs but
around one address tells the address to anyone who can search.  How much a term
reveals is its pointwise mutual information with the entity, as a share of the
information that the entity itself carries.  Both are counted in distinct texts,
so copies prove nothing, and the fewer texts hold the two together, the more the
share is drawn to none.  Terms above one share are
generalised, above a higher one removed, wherever they stand in a document that
holds the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import bitmaps, words
from airlake.llm.storage import small_batches, stored

KINDS = ["email", "ip", "card", "phone"]
#: Texts that speak against a link, besides those that show it.  Most texts have words of their own, so one
#: text that holds a term and an entity proves nothing; two that nobody else shares are enough to generalise it.
DOUBT = 0.5
#: Up to so many revealing terms are broadcast; more are joined by a shuffle.
BROADCAST_TERMS = 300_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Without the look-behind, a long run of digits would be tried from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            last = domain.end()
            yield start, last
        at = text.find("@", max(last, at + 1))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = [2 * int(c) for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[Span]:
    """(kind, start, end) in characters of all entities, by kind and then place.  Matches of a kind don't overlap."""
    spans: list[Span] = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _entity_id(text: str, span: Span) -> int:
    found = words.split(np.frombuffer(text[span[1] : span[2]].lower().replace(" ", "-").encode(), np.uint8), np.array([0, len(text[span[1] : span[2]].encode())]))
    return int(found.hashes.view(np.int64)[0])


def _holders(docs: DataFrame) -> DataFrame:
    """copy, entities, terms: what each document with an entity holds, each once; terms are the words outside entities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, entities, terms = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                spans = find_entities(text)
                if spans:
                    data = np.frombuffer(text.encode(), np.uint8)
                    found = words.split(data, np.array([0, len(data)]), lower=True)
                    byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                    free = np.ones(len(found.hashes), bool)
                    for _, start, end in spans:
                        free[np.searchsorted(found.end, byte[start], "right") : np.searchsorted(found.start, byte[end])] = False
                    rows.append(i)
                    entities.append(list({_entity_id(text, span) for span in spans}))
                    terms.append(np.unique(found.hashes[free]).view(np.int64))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (entities, terms)]
            yield pa.RecordBatch.from_arrays([batch.column("copy").take(pa.array(rows, pa.int64())), *lists], ["copy", "entities", "terms"])

    return docs.mapInArrow(run, "copy long, entities array<long>, terms array<long>")


def disclosing_terms(docs: DataFrame, generalise: float, remove: float) -> DataFrame:
    """copy, terms: for texts that hold an entity, the terms that reveal it and whether they must go.

    docs has the columns text and copy, a hash of the text.
    """
    docs = docs.where("text is not null")
    texts = stored(docs.groupBy("copy").agg(F.count("*").alias("n")), "texts")
    total = F.lit(max(texts.count(), 1))
    # A text that is copied holds the same each time.
    holders = stored(_holders(docs).groupBy("copy").agg(F.first("entities").alias("entities"), F.first("terms").alias("terms")), "holders")

    # An entity in every text tells nothing apart.  Those of one text alone share their terms, so one stands for all.
    entities = holders.select("copy", F.explode("entities").alias("entity"))
    entities = entities.join(entities.groupBy("entity").agg(F.count("*").alias("n")), "entity").where(F.col("n") < total)
    entities = entities.withColumn("entity", F.when(F.col("n") == 1, F.col("copy")).otherwise(F.col("entity"))).distinct()
    information = F.log2(total / F.col("n"))
    # More texts than this can't hold a term that reveals the entity, even if it stands in all of the entity's.
    most = F.col("n") * F.pow(F.lit(2.0), information * (1 - generalise * (1 + DOUBT / F.col("n")))) * (1 + 1e-9)
    entities = stored(entities.withColumns({"information": information, "most": most}).where("most >= 1"), "entities")
    holders = stored(holders.join(entities.select("copy").distinct(), "copy", "left_semi"), "holders")

    wanted = bitmaps.members(holders.select(F.explode("terms").alias("term")).distinct(), holders.agg(F.sum(F.size("terms"))).first()[0] or 0)
    copied = bitmaps.members(texts.where("n > 1").select("copy"), texts.where("n > 1").count())
    counts = docs.mapInArrow(lambda batches: _document_terms(batches, wanted, copied), "term long, copy long, n long")
    counts = counts.groupBy("term", "copy").agg(F.sum("n").alias("n"))
    holding = counts.groupBy("term").agg(F.sum(F.when(F.col("copy").isNull(), F.col("n")).otherwise(1)).alias("holding"))
    holding = stored(holding.where(F.col("holding") <= F.lit(entities.agg(F.max("most")).first()[0] or 0.0)), "holding")

    terms = bitmaps.matching(holders.select("copy", F.explode("terms").alias("term")), "term", bitmaps.members(holding.select("term"), holding.count()))
    met = terms.join(holding, "term").join(entities, "copy").where(F.col("holding") <= F.col("most"))
    met = stored(met.select("copy", "entity", "term", "holding", "information"), "met")
    linked = met.groupBy("entity", "term", "holding", "information").agg(F.count("*").alias("together"))
    # log P(entity | term) above log P(entity), as a share of the entity's information.
    share = (1 + F.log2(F.col("together") / F.col("holding")) / F.col("information")) * F.col("together") / (F.col("together") + DOUBT)
    revealing = linked.select("entity", "term", share.alias("share")).where(F.col("share") >= generalise)
    held = met.join(revealing, ["entity", "term"]).groupBy("copy", "term").agg((F.max("share") >= remove).alias("gone"))
    return stored(held.groupBy("copy").agg(F.collect_list(F.struct("term", "gone")).alias("terms")), "terms")


def _document_terms(batches: Iterator[pa.RecordBatch], wanted: bitmaps.Bitmap, copied: bitmaps.Bitmap) -> Iterator[pa.RecordBatch]:
    """How many texts of each block hold each wanted word; those that have copies are listed one by one."""
    for batch in batches:
        again, copies = copied.holds(batch.column("copy")), batch.column("copy").to_numpy()
        for row, data, offsets in words.blocks(batch.column("text")):
            found = words.split(data, offsets, lower=True)
            hit = bitmaps.found(wanted.value, found.hashes)
            text, keys = words.distinct_rows(np.repeat(np.arange(len(offsets) - 1), found.counts())[hit], found.hashes[hit])
            apart = again[row + text]
            single, counts = np.unique(keys[~apart], return_counts=True)
            copy, listed = words.distinct_rows(copies[row + text[apart]], keys[apart])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([single, listed]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(len(single), np.int64), copy]), mask=np.arange(len(single) + len(copy)) < len(single)),
                    pa.array(np.concatenate([counts, np.ones(len(copy))]).astype(np.int64)),
                ],
                ["term", "copy", "n"],
            )


def _term_spans(text: str, terms: dict[int, bool], taken: list[Span]) -> list[Span]:
    data = np.frombuffer(text.encode(), np.uint8)
    found = words.split(data, np.array([0, len(data)]), lower=True)
    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    hit = np.flatnonzero(np.isin(found.hashes.view(np.int64), list(terms)))
    spans = [("removed" if terms[int(found.hashes[i].view(np.int64))] else "term", int(place[found.start[i]]), int(place[found.end[i]])) for i in hit]
    return [s for s in spans if not any(a < s[2] and s[1] < b for _, a, b in taken)]


def _general(word: str) -> str:
    """A word's class, which is what remains of a generalised term."""
    return "[number]" if any(c.isdigit() for c in word) else "[name]" if word[:1].isupper() else "[word]"


def rewrite(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind; removed terms go altogether.  Overlapping spans are replaced as one."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= last:
            out += [text[last:start], "" if kind == "removed" else _general(text[start:end]) if kind == "term" else f"[{kind}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def sanitise(docs: DataFrame, generalise: float = 0.75, remove: float = 0.9, text: str = "text", spans: str = "spans") -> DataFrame:
    """docs with entities and revealing terms replaced in the text, and with their spans in the text as it was.

    spans is an array of (kind, start, end) in characters, end exclusive: by kind
    as listed in KINDS, then `term` and `removed`, each from the start on.  A null
    text stays null and has none.  A column already named like `spans` is replaced.
    """
    small_batches(docs.sparkSession)
    docs = docs.drop(spans)
    found = disclosing_terms(docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("copy")), generalise, remove)

    @F.pandas_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def run(texts: pd.Series, terms: pd.Series) -> pd.DataFrame:
        rows = []
        for value, revealing in zip(texts, terms):
            spans = find_entities(value) if value else []
            if value and revealing is not None and len(revealing):
                more = _term_spans(value, {t["term"]: t["gone"] for t in revealing}, spans)
                spans += sorted(more, key=lambda s: (s[0] == "removed", s[1]))
            rows.append((rewrite(value, spans) if spans else value, [{"kind": k, "start": a, "end": b} for k, a, b in spans]))
        return pd.DataFrame(rows, columns=["text", "spans"])

    found = found.select(F.col("copy").alias("_copy"), F.col("terms").alias("_terms"))
    if (found.agg(F.sum(F.size("_terms"))).first()[0] or 0) <= BROADCAST_TERMS:
        found = F.broadcast(found)
    done = docs.join(found, F.xxhash64(text) == F.col("_copy"), "left").withColumn("_done", run(F.col(text), F.col("_terms")))
    return done.withColumns({text: F.col("_done.text"), spans: F.col("_done.spans")}).select(*docs.columns, spans)
