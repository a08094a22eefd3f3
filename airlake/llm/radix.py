"""Ranks of all rows by several long keys, without a global sort.

A distributed radix sort, last digit first.  Each pass is a stable counting sort:
rows stand in places 0, 1, 2 and so on, every run of CHUNK places counts its
digits, and prefix sums over digits and runs give each row its next place.  A
task never holds more than one run's rows with the same digit at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.llm.storage import stored

#: Bits of a key sorted in one pass.
DIGIT = 11
#: Places counted together.
CHUNK = 4096


def _digit(key: str, shift: int) -> Column:
    """DIGIT bits of a key; negative numbers come first."""
    unsigned = F.col(key).bitwiseXOR(F.lit(-(1 << 63)))
    return F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit((1 << DIGIT) - 1)).cast("int")


def _counted(rows: DataFrame) -> DataFrame:
    """chunk, digit, before: how many rows come before the chunk's first with that digit."""
    counts = stored(rows.groupBy("chunk", "digit").agg(F.count(F.lit(1)).alias("n")), "counts")
    start, starts = 0, []
    for digit, n in sorted(counts.groupBy("digit").agg(F.sum("n")).collect()):  # 2**DIGIT rows at most
        starts.append((digit, start))
        start += n
    starts = rows.sparkSession.createDataFrame(starts, "digit int, start long")
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("earlier", F.coalesce(earlier, F.lit(0))).join(F.broadcast(starts), "digit").select("chunk", "digit", (F.col("start") + F.col("earlier")).alias("before"))


def ranks(rows: DataFrame, keys: Sequence[str], row: str) -> DataFrame:
    """row and rank: each row's number, from 1, in ascending order of the keys.

    The keys are longs without nulls, and `row` a long that tells rows apart.
    Rows whose keys are all equal are ranked in any order.  An empty table gives
    an empty result.
    """
    rows = stored(rows.select(F.col(row).alias("row"), *[F.col(k).alias(f"key{i}") for i, k in enumerate(keys)]), "keys")
    names = rows.columns[1:]
    # Digits that are the same in all rows need no pass.
    found = rows.agg(F.count(F.lit(1)).alias("n"), *[F.bit_or(k).bitwiseXOR(F.bit_and(k)).alias(k) for k in names]).first()
    first = True
    rows = rows.withColumn("place", F.col("row"))
    for key in reversed(names):
        for shift in range(0, 64, DIGIT):
            if not first and not ((found[key] or 0) >> shift) & ((1 << DIGIT) - 1):
                continue
            # The order before the first pass is arbitrary, so any even division will do.
            chunk = F.pmod(F.xxhash64("place"), F.lit(found["n"] // CHUNK + 1)) if first else F.floor(F.col("place") / CHUNK)
            rows = rows.withColumns({"digit": _digit(key, shift), "chunk": chunk})
            within = F.row_number().over(Window.partitionBy("chunk", "digit").orderBy("place"))
            placed = rows.withColumn("within", within).join(_counted(rows), ["chunk", "digit"])
            rows = stored(placed.select("row", *names, (F.col("before") + F.col("within") - 1).alias("place")), "places")
            first = False
    return rows.select(F.col("row").alias(row), (F.col("place") + 1).alias("rank"))
