"""Moving a corpus to new shard capacities with as few bytes copied as possible.

The corpus is cut into blocks: documents of one old shard whose texts share a
hash bucket, so that equal texts stay together.  Only a text whose copies take
more room than a whole shard has is cut up by key.  The blocks' sizes alone reach
the driver; their number depends on the number of shards, not on the corpus.  A
minimum-cost flow from old shards to new capacities says how many bytes go
where, whole blocks are dealt out to match it, and only shards that gain or
lose a block are written anew.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.session import run_dir

#: Hash buckets of each old shard, and the pieces that an oversized bucket is split into.
BUCKETS, PIECES = 256, 32

_BLOCK = ["old_shard", "bucket", "piece"]


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]] | None = None) -> list[list[int]]:
    """Bytes sent from each source to each target so that all supply is placed at the least total cost.

    The cost of a byte is 0 where source and target have the same number and 1
    elsewhere, unless `cost` says otherwise.  Paths of least cost are filled one
    after the other until no supply is left; the capacities must suffice.
    """
    if sum(supply) > sum(capacity):
        raise ValueError("the capacities are smaller than the supply")
    m, n = len(supply), len(capacity)
    cost = cost or [[int(i != j) for j in range(n)] for i in range(m)]
    flow = [[0] * n for _ in range(m)]
    left, room = list(supply), list(capacity)
    while any(left):
        # Distance from any source with supply left: forward arcs cost c, used arcs can be undone for -c.
        far_s = [0 if x else float("inf") for x in left]
        far_t, into, back = [float("inf")] * n, [-1] * n, [-1] * m
        changed = True
        while changed:
            changed = False
            for i in range(m):
                for j in range(n):
                    if far_s[i] + cost[i][j] < far_t[j]:
                        far_t[j], into[j], changed = far_s[i] + cost[i][j], i, True
                    if flow[i][j] and far_t[j] - cost[i][j] < far_s[i]:
                        far_s[i], back[i], changed = far_t[j] - cost[i][j], j, True
        target = min((j for j in range(n) if room[j]), key=lambda j: far_t[j])
        path, j = [], target
        while True:
            i = into[j]
            path.append((i, j, 1))
            if back[i] < 0:
                break
            path.append((i, back[i], -1))
            j = back[i]
        amount = min([left[i], room[target], *(flow[a][b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a][b] += way * amount
        left[i] -= amount
        room[target] -= amount
    return flow


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (j < total % shards) for j in range(shards)]


def deal_blocks(blocks: list[tuple], shards: int, capacities: list[int] | None = None) -> list[tuple]:
    """(old_shard, bucket, piece, shard, first slot) for blocks given as (old_shard, bucket, piece, bytes, rows).

    Largest first, each bucket goes where it fits and the flow still wants the
    most bytes from its old shard.  A bucket above a sixty-fourth of a shard, or
    above a whole one if a single text fills it (numbers from BUCKETS on), is
    dealt out piece by piece.  Capacities are equal unless given.
    """
    total = sum(b[3] for b in blocks)
    capacities = capacities or equal_capacities(total, shards)
    supply = [0] * (max((b[0] for b in blocks), default=-1) + 1)
    buckets = defaultdict(list)
    for b in blocks:
        supply[b[0]] += b[3]
        buckets[b[0], b[1]].append(b)
    units = []
    for pieces in buckets.values():
        size = sum(b[3] for b in pieces)
        share = 1 if pieces[0][1] >= BUCKETS else 64
        units += [(size, pieces)] if size * shards * share <= total else [(b[3], [b]) for b in pieces]
    units.sort(key=lambda u: (-u[0], u[1][0][:3]))
    wanted = cheapest_flow(supply, capacities)
    room = list(capacities)
    rows, out = [0] * shards, []
    for size, pieces in units:
        wants = wanted[pieces[0][0]]
        # The flow leads; a target that is full already waits for smaller blocks.
        shard = max(range(shards), key=lambda j: (size <= room[j], wants[j] > 0, min(wants[j], room[j]), room[j], -j))
        wants[shard] -= size
        room[shard] -= size
        for b in sorted(pieces):
            out.append((*b[:3], shard, rows[shard]))
            rows[shard] += b[4]
    return out


def reshard(
    docs: DataFrame, old_shard: Column, shards: int, capacities: list[int] | None = None, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """docs with the columns old_shard, bucket, piece, shard and first_slot.

    old_shard numbers the shard that holds a row now, from 0.  A row weighs its
    text's UTF-8 bytes plus one; a null text has none.  Rows with equal texts
    stay in one shard if they were in one, unless together they weigh more than
    an average new shard holds.  Nulls in `key` are allowed; repeated rows are
    kept.  An empty table gives an empty result.  Columns of docs with the new
    names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.withColumns({"old_shard": old_shard.cast("int"), "bucket": F.xxhash64(F.coalesce(F.col(text), F.lit("")))})
    weights = docs.groupBy("bucket").agg(F.sum(text_bytes(text)).alias("bytes"))
    total = weights.agg(F.sum("bytes")).first()[0] or 0
    # Fewer than 64 * shards texts weigh so much.  Each has a bucket of its own, in pieces by key.
    large = weights.where(F.col("bytes") * (shards * 64) > total).select("bucket").orderBy("bucket").collect()
    large = spark.createDataFrame([(r.bucket, BUCKETS + i) for i, r in enumerate(large)], "bucket long, first_slot int")
    docs = docs.drop("shard", "first_slot").join(F.broadcast(large), "bucket", "left")
    by_text, by_key = (F.pmod(x, F.lit(PIECES)) for x in (F.shiftright("bucket", 40), F.xxhash64(F.col(key))))
    docs = docs.withColumns(
        {
            "piece": F.when(F.col("first_slot").isNull(), by_text).otherwise(by_key).cast("int"),
            "bucket": F.coalesce("first_slot", F.pmod(F.shiftright("bucket", 20), F.lit(BUCKETS))).cast("int"),
        }
    ).drop("first_slot")
    sizes = docs.groupBy(*_BLOCK).agg(F.sum(text_bytes(text)).alias("bytes"), F.count("*").alias("rows"))
    dealt = deal_blocks([tuple(r) for r in sizes.collect()], shards, capacities)
    schema = "old_shard int, bucket int, piece int, shard int, first_slot long"
    # At most BUCKETS * PIECES rows for each old shard, and PIECES for each large text in it.
    return docs.join(F.broadcast(spark.createDataFrame(dealt, schema)), _BLOCK)


def text_bytes(text: str = "text") -> Column:
    """A row's weight: the UTF-8 bytes of its text, and one."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1


def rewrite(placed: DataFrame, job: str = "shards") -> DataFrame:
    """Write each shard that gains or loses rows to a folder of its own and return all rows, read back.

    `placed` comes from reshard().  Rows of untouched shards are taken from
    where they are.
    """
    moved = placed.where("old_shard != shard").select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
    touched = sorted(r.shard for r in moved.collect())
    path = run_dir(placed.sparkSession, job)
    affected = placed.where(F.col("shard").isin(touched)) if touched else placed.limit(0)
    affected.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    if not touched:
        return placed
    schema = placed.select(*[c for c in placed.columns if c != "shard"], "shard").schema
    written = placed.sparkSession.read.schema(schema).parquet(path)
    return written.unionByName(placed.where(~F.col("shard").isin(touched)))


def with_slots(placed: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place in its shard, from 0 without gaps: blocks in turn, rows by `order` within a block."""
    within = Window.partitionBy(*_BLOCK).orderBy(*order)
    return placed.withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1)
