"""Adding up arrays of numbers that many tasks make."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

#: Pieces an array is cut into, so that several tasks share the additions.
SLICES = 16
SCHEMA = "slice int, numbers binary"


def pieces(array: np.ndarray) -> pa.RecordBatch:
    """One task's array as rows of SCHEMA."""
    cut = np.array_split(array.ravel(), SLICES)
    return pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in cut], pa.binary())], ["slice", "numbers"])


def total(parts: DataFrame, like: np.ndarray) -> np.ndarray:
    """The sum of all arrays given to pieces(), with the shape and type of `like`; zeros if there are none."""
    dtype = like.dtype.str

    def add(key: tuple[Any, ...], groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = sum(np.frombuffer(x, dtype) for group in groups for x in group["numbers"])
        yield pd.DataFrame({"slice": [key[0]], "numbers": [whole.tobytes()]})

    found = sorted(parts.groupBy("slice").applyInPandas(add, SCHEMA).collect())
    return np.frombuffer(b"".join(row.numbers for row in found), dtype).reshape(like.shape) if found else np.zeros_like(like)
