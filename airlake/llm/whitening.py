"""Whitening of vectors: leading principal components at equal variance.

Every distinct vector counts once, however often it occurs.  Tasks add up sums
and then products of centred vectors; the covariance, whose size depends on the
number of dimensions only, is taken apart by airlake.llm.eigen, and the
components are broadcast to project all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import arrays, eigen
from airlake.llm.storage import stored

_LARGEST = float(2**63)


class Whitening(NamedTuple):
    """What fit() finds."""

    n: int  # distinct vectors
    sums: np.ndarray  # their sum in each dimension
    components: np.ndarray  # a unit vector in each row
    values: np.ndarray  # the variance along each component
    trace: float  # the variance in all dimensions
    identity_error: float  # largest difference between the covariance of whitened vectors and the identity

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened vectors, one in each row."""
        return (x - self.sums / self.n) @ self.components.T / np.sqrt(self.values)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(vectors: DataFrame, width: int, change, size: int) -> np.ndarray:
    """The sum of outer products of all vectors with themselves, after `change`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.zeros((size, size))
        for batch in batches:
            x = change(_matrix(batch.column(0), width))
            whole += x.T @ x
        yield arrays.pieces(whole)

    return arrays.total(vectors.mapInArrow(run, arrays.SCHEMA), np.zeros((size, size)))


def dimensions(vectors: DataFrame) -> int:
    """How long most values of column `x` are; the longest of equally frequent lengths, 0 in an empty table."""
    best = vectors.groupBy(F.size("x").alias("width")).count().agg(F.max(F.struct("count", "width"))).first()[0]
    return best["width"] if best else 0


def fit(vectors: DataFrame, width: int, k: int) -> Whitening | None:
    """The first k components of column `x`, arrays of `width` longs; fewer if
    the vectors vary in fewer directions, and None if they don't vary at all."""
    distinct = stored(vectors.select("x").distinct(), "vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.zeros(width + 1, np.int64)
        for batch in batches:
            whole += np.append(_matrix(batch.column(0), width).sum(axis=0), len(batch))
        yield arrays.pieces(whole)

    *sums, n = arrays.total(distinct.mapInArrow(add, arrays.SCHEMA), np.zeros(width + 1, np.int64)).tolist()
    if n == 0:
        return None
    mean = np.array(sums) / n
    covariance = _products(distinct, width, lambda x: x - mean, width) / n
    trace = float(np.trace(covariance))
    values, components = eigen.leading(covariance, k)
    real = values > 1e-12 * trace
    if not real.any():
        return None
    made = Whitening(n, np.array(sums), components[real], values[real], trace, 0.0)
    again = _products(distinct, width, made.project, int(real.sum())) / n
    return made._replace(identity_error=float(np.abs(again - np.eye(len(again))).max()))


def whiten(rows: DataFrame, k: int = 4, vector: str = "vector", key: str = "vec_id") -> DataFrame:
    """key, component, n, deviation, whitened, explained and identity_error: a row
    for each vector and component.

    `vector` holds arrays of longs.  Null vectors take no part, nor do those of
    another length than most.  Components are numbered from 1 by falling
    variance; a direction without variance is none, so equal vectors, a single
    one or an empty table give an empty result.  deviation is the squared
    distance from the mean, times n squared; null where a long can't hold it.
    Repeated rows each give their own.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("x")).where("x is not null and not exists(x, c -> c is null)")
    width = dimensions(rows)
    rows = rows.where(F.size("x") == width)
    found = fit(rows, width, k) if width else None
    schema = rows.select(F.col("key"), *[F.lit(None).cast(t).alias(c) for c, t in _COLUMNS.items()]).schema
    if found is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    model = rows.sparkSession.sparkContext.broadcast(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        count = len(m.values)
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            rough = ((float(m.n) * x - m.sums) ** 2).sum(axis=1)
            deviation = pa.array(((m.n * x - m.sums) ** 2).sum(axis=1), mask=rough >= _LARGEST * (1 - 1e-9))
            each = pa.array(np.repeat(np.arange(len(x)), count))
            same = lambda value: pa.array(np.full(len(each), value))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    same(m.n),
                    deviation.take(each),
                    pa.array(m.project(x).ravel()),
                    pa.array(np.tile(m.values / m.trace, len(x))),
                    same(m.identity_error),
                ],
                ["key", *_COLUMNS],
            )

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


_COLUMNS = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
