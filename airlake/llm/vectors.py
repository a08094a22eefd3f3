"""Exact search for the vectors with the largest inner products, with two cover trees.

A cover tree nests balls: each child lies within half its parent's radius around
a point of its own.  Queries have one tree and every block of vectors another.
Two balls can be skipped together when even their closest points would score
below the worst of the best k that each of the group's queries has so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.storage import stored
from airlake.session import run_dir

#: Queries broadcast at once, vectors in one tree, and points that aren't divided further.
QUERY_BLOCK, VECTOR_BLOCK, LEAF = 16_384, 16_384, 64
#: Tiny balls in a row after which the remaining points count as scattered.
SCATTERED = 16
#: The score of no vector; its negative is a number, too.
NONE = -(2**63 - 1)


class Node(NamedTuple):
    """A ball around one of its points: members, children by number, and where the ball ends."""

    center: np.ndarray
    radius: float
    points: np.ndarray
    children: list[int]


def cover_tree(points: np.ndarray) -> list[Node]:
    """The nodes of a cover tree over the rows of points; the first is the root."""
    nodes: list[Node] = []
    todo = [(np.arange(len(points)), -1)]
    while todo:
        members, parent = todo.pop()
        center = points[members[0]]
        far = np.sqrt(((points[members] - center) ** 2).sum(axis=1))
        radius = float(far.max(initial=0))
        if parent >= 0:
            nodes[parent].children.append(len(nodes))
        nodes.append(Node(center, radius, members, []))
        if len(members) <= LEAF or radius == 0:
            continue
        number, rest, few, tiny = len(nodes) - 1, members, [], 0
        while len(rest) and tiny < SCATTERED:
            near = ((points[rest] - points[rest[0]]) ** 2).sum(axis=1) <= (radius / 2) ** 2
            if near.sum() > LEAF // 8:
                todo.append((rest[near], number))
                tiny = 0
            else:
                few.append(rest[near])
                tiny += 1
            rest = rest[~near]
        # Tiny balls and scattered points share leaves; their radius is measured, so bounds still hold.
        few = np.concatenate([*few, rest])
        for at in range(0, len(few), LEAF):
            group = few[at : at + LEAF]
            nodes[number].children.append(len(nodes))
            nodes.append(Node(points[group[0]], float(np.sqrt(((points[group] - points[group[0]]) ** 2).sum(axis=1)).max()), group, []))
    return nodes


class Best:
    """The k best vectors of each query: scores in falling order, equal scores by rising id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take scores (one row per query in rows, one column per id) into account."""
        better = scores.max(axis=1, initial=NONE) >= self.scores[rows, -1]
        rows, scores = rows[better], scores[better]
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def dual_search(queries: np.ndarray, query_ids: np.ndarray, tree: list[Node], points: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Enter into best what a block of integer vectors adds for all queries but those of the same id."""
    places, other = queries.astype(float), cover_tree(points.astype(float))
    exact = np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * points.shape[1] < 2**53
    floats = points.astype(float)
    norms = [[float(np.linalg.norm(n.center)) for n in t] for t in (tree, other)]

    def most(i: int, j: int) -> float:
        q, p = tree[i], other[j]
        bound = q.center @ p.center + norms[0][i] * p.radius + norms[1][j] * q.radius + q.radius * p.radius
        return bound + 1e-9 * abs(bound) + 1e-6

    heap = [(-most(0, 0), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        q, p = tree[i], other[j]
        if -bound < best.scores[q.points, -1].min():
            continue
        if not q.children and not p.children:
            scores = (places[q.points] @ floats[p.points].T).astype(np.int64) if exact else queries[q.points] @ points[p.points].T
            own = query_ids[q.points][:, None] == ids[p.points]
            best.add(q.points, ids[p.points], np.where(own, NONE, scores))
        elif p.children and (not q.children or p.radius >= q.radius):
            for c in p.children:
                heapq.heappush(heap, (-most(i, c), i, c))
        else:
            for c in q.children:
                heapq.heappush(heap, (-most(c, j), c, j))


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """query_id, rank, key and score: the k best rows for each query, by inner product.

    `vector` is an array of longs.  A query is never its own result; ties go to
    smaller keys.  Queries with fewer candidates have fewer rows.  Null keys and
    vectors that are null, empty or hold nulls take no part, and vectors of
    different lengths aren't compared.  Queries are broadcast in blocks of a
    fixed size, and every block meets all vectors.
    """
    usable = F.col("vector").isNotNull() & F.col("key").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), is_query.alias("is_query")).where(usable)
    queries = stored(rows.where("is_query").select("key", "vector"), "queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    path = run_dir(vectors.sparkSession, "nearest")
    schema = "query_id long, key long, score long"
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toPandas()
        sets = [(np.stack(g["vector"].to_numpy()).astype(np.int64), g["key"].to_numpy()) for _, g in chosen.groupby(chosen["vector"].map(len))]
        sent = vectors.sparkSession.sparkContext.broadcast(sets)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            states = {q.shape[1]: (q, ids, cover_tree(q.astype(float)), Best(len(q), k)) for q, ids in sent.value}
            for batch in batches:
                sizes = np.diff(batch.column("vector").offsets.to_numpy())
                for width, (q, ids, tree, best) in states.items():
                    same = np.flatnonzero(sizes == width)
                    for at in range(0, len(same), VECTOR_BLOCK):
                        part = batch.take(pa.array(same[at : at + VECTOR_BLOCK]))
                        points = part.column("vector").flatten().to_numpy().reshape(len(part), width)
                        dual_search(q, ids, tree, points, part.column("key").to_numpy(), best)
            for _, ids, _, best in states.values():
                real = best.scores > NONE
                query, _ = np.nonzero(real)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(best.ids[real]), pa.array(best.scores[real])], ["query_id", "key", "score"])

        rows.select("key", "vector").mapInArrow(search, schema).write.mode("append").parquet(path)
    found = vectors.sparkSession.read.schema(schema).parquet(path) if blocks else vectors.sparkSession.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
