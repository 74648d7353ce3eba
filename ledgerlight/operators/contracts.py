"""Data-contract checks: count violations per rule in one aggregate pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ContractViolation(ValueError):
    """Raised when a written table breaks its contract."""


def violation_counts(df: DataFrame, rules: dict[str, F.Column]) -> dict[str, int]:
    """Rows violating each rule (condition true means a violation)."""
    if not rules:
        return {}
    row = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()]).first()
    return {n: int(row[n]) for n in rules}


def key_repeats(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows beyond the first per key (nulls equal)."""
    row = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("r")).first())
    return int(row["r"])


def enforce(df: DataFrame, rules: dict[str, F.Column], unique: Sequence[str] = (),
            columns: Sequence[str] = ()) -> None:
    """Fail when any rule is violated, the key repeats or the columns differ."""
    problems = {n: v for n, v in violation_counts(df, rules).items() if v}
    if unique:
        r = key_repeats(df, unique)
        if r:
            problems["key_repeated"] = r
    if columns and list(df.columns) != list(columns):
        problems["column_order"] = 1
    if problems:
        raise ContractViolation(f"contract violated: {problems}")


def not_null(cols: Sequence[str]) -> dict[str, F.Column]:
    return {f"{c}_null": F.col(c).isNull() for c in cols}


def missing_keys(rows: DataFrame, key: F.Column, others: DataFrame, other_key: F.Column) -> DataFrame:
    """One row, ``violations``: rows whose key is not null and not among the other table's keys.

    Keys are counted first, so that a frequent one is looked up once.
    """
    counts = rows.select(key.alias("_key")).where(F.col("_key").isNotNull()).groupBy("_key").agg(F.count("*").alias("_n"))
    known = others.select(other_key.alias("_key")).distinct()
    return counts.join(known, "_key", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))


def in_band(figure: F.Column, low: float = float("-inf"), high: float = float("inf"), above: bool = False) -> F.Column:
    """Whether a count, mean or share lies from ``low`` to ``high``, or strictly above ``low``; a null does not."""
    return F.coalesce((figure > low if above else figure >= low) & (figure <= high), F.lit(False))
