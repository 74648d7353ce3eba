"""Ordered scans that stay distributed: rank, lag and running sums.

A window with no PARTITION BY, or partitioned by a key that holds a third
of all rows, sends those rows to one task.  ``ordered_scan`` instead
range-partitions on (group, order) keys so that even one huge group is
spread over many tasks, scans each partition in sorted order by
Arrow batches, and then repairs the partition boundaries with a
per-partition carry-in table whose size is bounded by the partition
count (not by the data).  The scanned partitions are checkpointed first,
so the carry-in table and the rows always come from the same partitioning,
and a lost executor recomputes from the checkpoint.

The order must be total (include a unique tie key); results are exact and
do not depend on how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.session import checkpoint_dir

FEW_GROUPS = 10_000
GAPS = "gaps"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _same(a, b) -> bool:
    a_null = a is None or (isinstance(a, float) and np.isnan(a))
    b_null = b is None or (isinstance(b, float) and np.isnan(b))
    if a_null or b_null:
        return a_null and b_null
    return a == b


def _same_key(a: Sequence, b: Sequence) -> bool:
    return all(_same(x, y) for x, y in zip(a, b))


def _changes(column: pa.Array, before: pa.Array | None) -> np.ndarray:
    """Where a value differs from the one above it; nulls are equal, and so is not-a-number to them."""
    previous = _shifted(column, before)
    if pa.types.is_floating(column.type):
        column, previous = (pc.if_else(pc.is_nan(x), pa.scalar(None, x.type), x) for x in (column, previous))
    nulls = pc.xor(pc.is_null(column), pc.is_null(previous))
    return pc.or_(nulls, pc.fill_null(pc.not_equal(column, previous), False)).to_numpy(zero_copy_only=False)


def _shifted(column: pa.Array, before: pa.Array | None) -> pa.Array:
    first = pa.nulls(1, column.type) if before is None else before
    return pa.concat_arrays([first, column.slice(0, len(column) - 1)])


def _jumps(column: pa.Array, before: pa.Array | None, new: np.ndarray, limit: int) -> pa.Array:
    """1 where a value exceeds the one above it in its group by more than ``limit``."""
    steps = pc.subtract(column, _shifted(column, before))
    return pc.if_else(pa.array(new), 0, pc.fill_null(pc.greater(steps, limit), False).cast(pa.int64()))


def _scan_partition(group_by: list[str], lag: list[str], cumsum: list[str],
                    cum_integral: dict[str, bool], gap: tuple[str, int] | None):
    """Build the per-partition scanner used by ``mapInArrow``; input columns pass through unchanged."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid = TaskContext.get().partitionId()
        above: dict[str, pa.Array] = {}  # last value of each key and lag column
        groups, place, rows, sums = -1, 0, 0, dict.fromkeys(cumsum, 0)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            new = np.zeros(n, dtype=bool)
            for c in group_by:
                new |= _changes(batch.column(c), above.get(c))
            new[0] |= rows == 0
            local = groups + np.cumsum(new)
            index = np.arange(n)
            start = np.maximum.accumulate(np.where(new, index, -1))
            continued = start < 0
            position = np.where(continued, index + place, index - start) + 1
            columns = {"_pid": pa.array(np.full(n, pid, np.int32)), "_seq": pa.array(index + rows),
                       "_lgid": pa.array(local.astype(np.int64)), "_pos": pa.array(position.astype(np.int64))}
            for c in cumsum:
                kind = np.int64 if cum_integral[c] else np.float64
                column = batch.column(c) if c != GAPS else _jumps(batch.column(gap[0]), above.get(gap[0]), new, gap[1])
                values = column.cast(pa.from_numpy_dtype(kind)).fill_null(0).to_numpy(zero_copy_only=False)
                total = pd.Series(values).groupby(local).cumsum().to_numpy()
                total = np.where(continued, total + sums[c], total)
                columns[f"cum_{c}"], sums[c] = pa.array(total.astype(kind)), total[-1]
            for c in lag:
                previous = _shifted(batch.column(c), above.get(c))
                columns[f"prev_{c}"] = pc.if_else(pa.array(new), pa.scalar(None, previous.type), previous)
            above = {c: batch.column(c).slice(n - 1) for c in {*group_by, *lag, *([gap[0]] if gap else [])}}
            groups, place, rows = int(local[-1]), int(position[-1]), rows + n
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])

    return scan


def ordered_scan(df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = (),
                 lag: Iterable[str] = (), cumsum: Iterable[str] = (),
                 num_partitions: int | None = None, gap: tuple[str, int] | None = None) -> DataFrame:
    """Scan ``df`` in (group_by, order_by) order without a single-task window.

    Adds ``_pos`` (1-based position inside the group), ``prev_<c>`` for
    each ``lag`` column (null on a group's first row) and ``cum_<c>`` for
    each ``cumsum`` column (inclusive running sum inside the group, nulls
    as 0).  ``order_by`` entries may be column names or sort expressions
    such as ``F.col('score').desc()``.  With ``gap``, a long column and a limit,
    ``cum_gaps`` counts how often the column has so far grown by more than the limit
    from one row of the group to the next.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group_by, lag, cumsum = list(group_by), list(lag), [*cumsum, *([GAPS] if gap else [])]
    keys = [_col(c) for c in group_by] + [_col(c) for c in order_by]
    n_parts = _partitions(df, num_partitions)
    # The input is read twice (range-bound sampling, then the scan); keep it for the scan's duration.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = source.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)

    fields = {f.name: f for f in df.schema.fields}
    cum_integral = {c: c == GAPS or isinstance(fields[c].dataType, _INTEGRAL) for c in cumsum}
    out_fields = list(df.schema.fields) + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_seq", T.LongType()),
        T.StructField("_lgid", T.LongType()), T.StructField("_pos", T.LongType())]
    out_fields += [T.StructField(f"cum_{c}", T.LongType() if cum_integral[c] else T.DoubleType())
                   for c in cumsum]
    out_fields += [T.StructField(f"prev_{c}", fields[c].dataType) for c in lag]
    scanned = ranged.mapInArrow(_scan_partition(group_by, lag, cumsum, cum_integral, gap),
                                 T.StructType(out_fields)).checkpoint(eager=True)
    source.unpersist()

    # One row per partition: its first group key and the state of its last row.
    edge = F.col(gap[0]) if gap else F.lit(None)
    last_state = F.struct(*[F.col(c) for c in group_by], F.col("_lgid"), F.col("_pos"), edge.alias("_edge"),
                          *[F.col(f"cum_{c}") for c in cumsum], *[F.col(c) for c in lag])
    first_key = F.struct(*[F.col(c) for c in group_by]) if group_by else F.lit(None)
    summary = (scanned.groupBy("_pid")
               .agg(F.min_by(first_key, F.col("_seq")).alias("first"), F.min_by(edge, F.col("_seq")).alias("edge"),
                    F.max_by(last_state, F.col("_seq")).alias("last"))
               .orderBy("_pid").collect())

    carry_rows = []
    carry = None  # (key, pos, sums, last values, last value of the gap column)
    for row in summary:
        first = [row["first"][c] for c in group_by] if group_by else []
        last = row["last"]
        last_key = [last[c] for c in group_by]
        continues = carry is not None and _same_key(first, carry[0])
        if continues and gap and row["edge"] - carry[4] > gap[1]:
            carry[2][GAPS] += 1
        if continues:
            carry_rows.append((row["_pid"], carry[1], *[carry[2][c] for c in cumsum],
                               *[carry[3][c] for c in lag]))
        single = last["_lgid"] == 0
        if continues and single:
            carry = (last_key, carry[1] + last["_pos"],
                     {c: carry[2][c] + last[f"cum_{c}"] for c in cumsum},
                     {c: last[c] for c in lag}, last["_edge"])
        else:
            carry = (last_key, last["_pos"], {c: last[f"cum_{c}"] for c in cumsum},
                     {c: last[c] for c in lag}, last["_edge"])

    if not carry_rows:
        return scanned.drop("_pid", "_seq", "_lgid")

    carry_schema = T.StructType(
        [T.StructField("_pid", T.IntegerType()), T.StructField("_pos_in", T.LongType())]
        + [T.StructField(f"_cum_in_{c}", T.LongType() if cum_integral[c] else T.DoubleType())
           for c in cumsum]
        + [T.StructField(f"_prev_in_{c}", fields[c].dataType) for c in lag])
    carry_df = spark.createDataFrame(carry_rows, carry_schema)
    fixed = scanned.join(F.broadcast(carry_df), "_pid", "left")
    first_group = (F.col("_lgid") == 0) & F.col("_pos_in").isNotNull()
    updates = {"_pos": F.when(first_group, F.col("_pos") + F.col("_pos_in")).otherwise(F.col("_pos"))}
    for c in cumsum:
        updates[f"cum_{c}"] = F.when(first_group, F.col(f"cum_{c}") + F.col(f"_cum_in_{c}")) \
            .otherwise(F.col(f"cum_{c}"))
    for c in lag:
        updates[f"prev_{c}"] = F.when(first_group & (F.col("_seq") == 0), F.col(f"_prev_in_{c}")) \
            .otherwise(F.col(f"prev_{c}"))
    fixed = fixed.withColumns(updates)
    drop = ["_pid", "_seq", "_lgid", "_pos_in"] + [f"_cum_in_{c}" for c in cumsum] \
        + [f"_prev_in_{c}" for c in lag]
    return fixed.drop(*drop)


def rank_within(df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = (),
                rank_col: str = "_rank") -> DataFrame:
    """1-based row position inside each group under a total order."""
    return ordered_scan(df, order_by, group_by).withColumnRenamed("_pos", rank_col)


def join_groups(df: DataFrame, groups: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add the columns of a table with one row per group to each row of its group; null is a group too.

    Up to ``FEW_GROUPS`` groups are sent to all executors, so that a group with most
    of the rows stays spread out; only more groups than that meet their rows by a shuffle.
    """
    checkpoint_dir(df.sparkSession)
    groups = groups.checkpoint()
    few = groups.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS
    names = {c: f"_group{k}" for k, c in enumerate(group_by)}
    renamed = groups.withColumnsRenamed(names)
    cond = [df[c].eqNullSafe(renamed[name]) for c, name in names.items()]
    return df.join(F.broadcast(renamed) if few else renamed, cond).drop(*names.values())


def with_group_size(df: DataFrame, group_by: Sequence[str] = (), size_col: str = "_n") -> DataFrame:
    """Attach the row count of each row's group.

    The aggregate is partial (map-side) so a hot group never lands in one
    task; the count table has one row per group.
    """
    group_by = list(group_by)
    if not group_by:
        total = df.agg(F.count(F.lit(1)).alias(size_col))
        return df.join(F.broadcast(total), how="inner")
    return join_groups(df, df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(size_col)), group_by)


def rank_bucket(rank: Column, n: Column, q: int) -> Column:
    """Equal-count bucket of a 1-based rank among n rows.

    bucket = max(1, ceil((r - 1) * q / (n - 1))), and 1 when n = 1.
    """
    raw = F.ceil((rank - 1) * F.lit(q) / F.greatest(n - 1, F.lit(1)))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")
