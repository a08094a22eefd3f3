"""Exact duplicates, found without moving the documents that have none.

The first pass counts how many texts set each place of a one-hash Bloom filter
and keeps the places that were set twice or more, as bitmaps.  The second pass
looks every text up: where its place was set once, no other text is equal, and
the document goes straight through.  The others, copies and a few by chance, are
grouped by their SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.storage import stored

#: Places for each document; one text in so many passes the filter by chance.
PLACES = 16
#: The filter's bitmaps have this many bits at most, 64 MB, and always fit a
#: broadcast.  A larger table fills them up, so that more documents are grouped.
MOST_BITS = 1 << 29
#: Groups that hold more than one in so many documents are joined by broadcast.
HOT = 1000


def repeated_places(places: DataFrame) -> DataFrame:
    """bucket, bits: bitmaps of the values of column `place` that occur twice or more."""
    twice = places.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bucket = F.bitmap_bucket_number("place").alias("bucket")
    return twice.groupBy(bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))


def _is_set(bits: Column, place: Column) -> Column:
    """Whether a place's bit is set in the bitmap of its bucket."""
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (at % 8).cast("int")) == 1


def _sorted_out(docs: DataFrame, text: str, key: str) -> tuple[DataFrame, DataFrame, int]:
    """(documents without an equal, documents that may have one, number of all), each as row, key, digest."""
    total = docs.count()
    bits = min(MOST_BITS, max(1, total) * PLACES)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), whole.alias("text"), F.pmod(F.xxhash64(whole), F.lit(bits)).alias("place"))
    seen = stored(repeated_places(rows.select("place")), "places")
    looked_up = rows.join(F.broadcast(seen), F.bitmap_bucket_number("place") == F.col("bucket"), "left")
    may_repeat = F.coalesce(_is_set(F.col("bits"), F.col("place")), F.lit(False))
    alone, met = looked_up.where(~may_repeat), looked_up.where(may_repeat)
    columns = ["row", "key", F.sha2(F.col("text").cast("binary"), 256).alias("digest")]
    return alone.select(*columns), met.select(*columns), total


def distinct_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """docs with one row for every text: of equal texts, the row with the largest key.

    Texts are compared as they are; null counts as empty.  A null key comes
    before all others, and of rows with equal keys and texts any one stays.
    Columns may have any names; an empty table gives an empty result.
    """
    alone, met, _ = _sorted_out(docs, text, key)
    last = met.groupBy("digest").agg(F.max_by("row", F.struct("key")).alias("row"))
    return alone.select("row.*").unionByName(last.select("row.*"))


def duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """key, keep_id, group_size, kept and text_sha256 of every document.

    keep_id is the largest key among equal texts, group_size their number.
    Null texts, null keys and empty tables are treated as in distinct_documents();
    rows with equal keys and texts are all kept or all dropped.
    """
    alone, met, total = _sorted_out(docs, text, key)
    groups = met.groupBy("digest").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "groups")
    # At most HOT groups can be this large.  Their rows stay where they are; no other group is large enough to hold up a task.
    hot = F.col("group_size") * HOT > total
    marked = met.join(F.broadcast(groups.where(hot)), "digest", "left")
    own = {"keep_id": F.coalesce("keep_id", "key"), "group_size": F.coalesce("group_size", F.lit(1).cast("long"))}
    parts = [
        alone.withColumns({"keep_id": F.col("key"), "group_size": F.lit(1).cast("long")}),
        marked.where("group_size is not null"),
        marked.where("group_size is null").drop("keep_id", "group_size").join(groups.where(~hot), "digest", "left").withColumns(own),
    ]
    columns = [F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")]
    first, *more = [part.select(*columns) for part in parts]
    for part in more:
        first = first.unionByName(part)
    return first
