"""Embedding vectors as whole numbers, and exact sums over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateia.session import ship_with_tasks

ship_with_tasks(__name__)


def whole_vectors(df: DataFrame, column: str, scale: int, shift: int = 0) -> DataFrame:
    """Rows whose vector is complete and finite, with the vector as ``floor(scale * entry) + shift``.

    Entries must stay below 2^62 in size after scaling.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("bigint") + shift)
    return df.where(F.coalesce(finite, F.lit(False))).withColumn(column, whole)


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows; all must have the same length."""
    lengths = set(column.value_lengths().to_pylist())
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(lengths)[:5]}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact(numbers: np.ndarray, bits: int = 20) -> np.ndarray:
    """The same numbers, as Python integers if sums of their squares might not fit 64 bits."""
    return numbers if np.abs(numbers).max(initial=0) < 1 << bits else numbers.astype(object)


def sum_over(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> list[int]:
    """The sum of ``measure``, a vector of whole numbers, over all batches of rows; empty without rows.

    Tasks add up their own batches, and Spark adds the tasks' sums by position.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(batch).astype(object)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                              pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))],
                                             ["position", "total"])

    summed = df.mapInArrow(run, "position int, total decimal(38,0)").groupBy("position").agg(F.sum("total"))
    return [int(total) for _, total in sorted(map(tuple, summed.collect()))]
