"""Long vectors of counts, one from each task, added up on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

SCHEMA = "slice int, part int, counts binary"
SLICE = 1 << 16
FAN_IN = 32


def sliced(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's vector as rows of ``SCHEMA``, each with a slice of it."""
    part = TaskContext.get().partitionId()
    for k in range(0, len(counts), SLICE):
        yield pa.RecordBatch.from_arrays(
            [pa.array([k // SLICE], pa.int32()), pa.array([part], pa.int32()),
             pa.array([counts[k:k + SLICE].astype(np.int64).tobytes()], pa.binary())], ["slice", "part", "counts"])


def _added(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts"))
    return pa.table({"slice": table.column("slice")[:1], "part": table.column("part")[:1],
                     "counts": pa.array([total.tobytes()], pa.binary())})


def summed(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of the vectors of all tasks; no task adds more than ``FAN_IN`` slices at a time."""
    left = parts.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // FAN_IN)
        parts = parts.withColumn("part", (F.col("part") % left).cast("int")).groupBy("slice", "part").applyInArrow(
            _added, SCHEMA)
    total = np.zeros(size, np.int64)
    for row in parts.collect():
        counts = np.frombuffer(row["counts"], np.int64)
        total[row["slice"] * SLICE:][:len(counts)] += counts
    return total
