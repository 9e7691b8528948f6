"""Compression of vectors to short codes: one codebook entry per part of the vector.

Each part position has its own codebook, refined by rounds of assigning every part to
its nearest entry and moving the entries to the mean of their parts.  Most parts keep
their entry from round to round, and norm-of-sum bounds tell which: a part stores its
distance to its own entry and to the second nearest, and the round in which both were
measured.  All earlier codebooks are kept (they are tiny), so the bounds are shifted by
the net way each entry has moved since that round, which is never more than the sum of
its moves.  Only where the shifted bounds meet are all distances measured again.

Vectors and bounds are stored after each round, so a lost executor costs one round at
most.  Sums and distances are whole numbers, and exact.

Defined cases: incomplete vectors are left out, repeated rows count each, fewer vectors
than entries make a smaller codebook, equal distances go to the lower entry, an entry
without parts stays where it is, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateia.llm.vectors import exact, matrix, sum_over
from plateia.session import ship_with_tasks, work_path

#: Bounds this close, in shares of a distance, count as meeting: doubles round.
SLACK = 1e-9

ship_with_tasks(__name__)


def split(rows: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as an array of row, part and position within the part."""
    if rows.shape[1] % parts:
        raise ValueError(f"{rows.shape[1]} dimensions do not make {parts} equal parts")
    return exact(rows.reshape(len(rows), parts, -1), 27)


def ways(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """By round, part and entry: the net way to the newest codebook, and the longest way of any other entry."""
    own = np.sqrt((np.stack([history[-1] - book for book in history]).astype(float) ** 2).sum(-1))
    others = np.repeat(own[:, :, None, :], own.shape[2], 2)
    others[:, :, np.arange(own.shape[2]), np.arange(own.shape[2])] = 0
    return own, others.max(-1)


def assign(vectors: DataFrame, column: str, history: list[np.ndarray]) -> DataFrame:
    """Update each part's entry (``codes``) and bounds (``near, second, measured``) to the newest codebook."""
    book, now = history[-1], len(history) - 1
    own, others = ways(history)
    at = np.arange(len(book))

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = split(matrix(batch[column]), len(book))
            codes, near, second, measured = (matrix(batch[name]).copy() for name in ("codes", "near", "second", "measured"))
            sure = near + own[measured, at, codes] < (second - others[measured, at, codes]) * (1 - SLACK)
            for part in at:
                again = np.flatnonzero(~sure[:, part])
                far = ((parts[again, part, None] - book[part]) ** 2).sum(-1)
                codes[again, part] = best = far.argmin(1)
                near[again, part] = np.sqrt(far[np.arange(len(far)), best].astype(float))
                far = far.astype(float)
                far[np.arange(len(far)), best] = np.inf
                second[again, part] = np.sqrt(far.min(1))
                measured[again, part] = now
            for name, values in (("codes", codes), ("near", near), ("second", second), ("measured", measured)):
                lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(book))
                place = batch.schema.get_field_index(name)
                batch = batch.set_column(place, name, lists.cast(batch.schema.field(name).type))
            yield batch

    return vectors.mapInArrow(run, vectors.schema)


def moved(vectors: DataFrame, column: str, book: np.ndarray) -> np.ndarray:
    """The codebook with every entry at the mean of its parts, rounded down."""
    def totals(batch):
        parts, codes = split(matrix(batch[column]), len(book)), matrix(batch["codes"])
        found = np.zeros((*book.shape[:2], book.shape[2] + 1), dtype=object)
        for part in range(len(book)):
            for entry in np.unique(codes[:, part]):
                mine = parts[codes[:, part] == entry, part]
                found[part, entry] = [*mine.sum(0), len(mine)]
        return found.ravel()

    found = np.array(sum_over(vectors, totals), dtype=object).reshape(*book.shape[:2], -1)
    sums, counts = found[..., :-1], found[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), book).astype(np.int64)


def compress(vectors: DataFrame, column: str, key: str = "vec_id", parts: int = 8, entries: int = 16,
             rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """The vectors with ``codes`` (an entry per part) and ``error`` (squared distance), and the codebooks.

    ``column`` holds whole numbers.  The codebooks start from the vectors with the smallest keys.
    """
    spark = vectors.sparkSession
    path = work_path(spark, "vector-codes")
    fresh = lambda value, kind: F.array_repeat(F.lit(value), parts).cast(f"array<{kind}>")
    columns = vectors.columns
    vectors = vectors.withColumns({"codes": fresh(0, "bigint"), "near": fresh(float("inf"), "double"),
                                   "second": fresh(0.0, "double"), "measured": fresh(0, "bigint")})
    first = [row[0] for row in vectors.orderBy(key, column).limit(entries).select(column).collect()]
    if not first:
        return vectors.select(*columns, "codes", F.lit(None).cast("decimal(38,0)").alias("error")), np.zeros((parts, 0, 0), np.int64)
    history = [np.stack(split(np.array(first, np.int64), parts), 1).astype(np.int64)]
    for n in range(rounds + 1):
        assign(vectors, column, history).write.parquet(f"{path}/round-{n}")
        vectors = spark.read.parquet(f"{path}/round-{n}")
        if n < rounds:
            history.append(moved(vectors, column, history[-1]))
    book = history[-1]

    def errors(batches):
        for batch in batches:
            rows, codes = split(matrix(batch[column]), parts), matrix(batch["codes"])
            far = ((rows - book[np.arange(parts), codes]) ** 2).sum((1, 2))
            found = pa.array(map(str, far), pa.string()).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), found], [*kept, "error"])

    kept = [*columns, "codes"]
    chosen = vectors.select(*kept)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in chosen.schema)
    return chosen.mapInArrow(errors, f"{schema}, error decimal(38,0)"), book
