"""Cleaning rules for raw invoice lines.

Two rule sets exist: the lifetime-value set keeps every country and drops
non-positive prices and quantities; the send-time set keeps United
Kingdom lines only and keeps zero quantities and any price.  Both drop
lines without a customer and cancellations, then keep the first line in
file order per (invoice, stock code, customer).  De-duplication is a
grouped ``min_by`` so it aggregates map-side instead of sorting whole
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stock codes that are not products, per rule set.
VALUE_EXCLUDED_CODES = ["POST", "D", "M", "DOT", "BANK CHARGES", "AMAZONFEE", "S", "PADS", "C2"]
ENGAGEMENT_EXCLUDED_CODES = ["POST", "D", "M", "BANK CHARGES", "ADJUST", "ADJUST2", "DOT"]

LINE_COLUMNS = ["invoice_id", "stock_code", "description", "quantity", "ts", "unit_price",
                "customer_id", "country"]
LINE_KEY = ["invoice_id", "stock_code", "customer_id"]


def _true(cond) -> F.Column:
    return F.coalesce(cond, F.lit(False))


def whole_customer_id(df: DataFrame, col: str = "customer_id") -> DataFrame:
    """Cast a double customer id to bigint; a fractional id fails the job."""
    checked = F.when(F.col(col) != F.floor(F.col(col)),
                     F.raise_error(F.concat(F.lit("fractional customer id: "), F.col(col).cast("string"))))
    return df.withColumn(col, F.coalesce(checked.cast("long"), F.col(col).cast("long")))


def value_rules() -> list[tuple[str, F.Column]]:
    """Ordered (rule name, failing condition) of the lifetime-value rule set."""
    return [
        ("null_customer", F.col("customer_id").isNull()),
        ("cancelled_invoice", _true(F.col("invoice_id").startswith("C"))),
        ("non_product_code", _true(F.col("stock_code").isin(VALUE_EXCLUDED_CODES))),
        ("non_positive_price", _true(F.col("unit_price") <= 0)),
        ("non_positive_quantity", _true(F.col("quantity") <= 0)),
    ]


def engagement_rules() -> list[tuple[str, F.Column]]:
    """Ordered (rule name, failing condition) of the send-time rule set."""
    return [
        ("null_customer", F.col("customer_id").isNull()),
        ("cancelled_invoice", _true(F.col("invoice_id").startswith("C"))),
        ("negative_quantity", _true(F.col("quantity") < 0)),
        ("non_product_code", _true(F.col("stock_code").isin(ENGAGEMENT_EXCLUDED_CODES)
                                   | F.col("stock_code").startswith("TEST"))),
        ("non_uk_country", ~_true(F.col("country") == "United Kingdom")),
    ]


def prefilter(rules_name: str) -> F.Column:
    """Conjunction of simple predicates implied by a rule set, for parquet pushdown.

    Each conjunct keeps every row the exact rules keep (nulls included), so
    applying it first only lets the scan skip row groups; the exact rule
    chain runs afterwards.
    """
    def positive(c: str, strict: bool) -> F.Column:
        cmp = F.col(c) > 0 if strict else F.col(c) >= 0
        return cmp | F.col(c).isNull()

    if rules_name == "value":
        return F.col("customer_id").isNotNull() & positive("unit_price", True) & positive("quantity", True)
    if rules_name == "engagement":
        return (F.col("customer_id").isNotNull() & positive("quantity", False)
                & (F.col("country") == "United Kingdom"))
    raise ValueError(rules_name)


def first_failing_rule(rules: list[tuple[str, F.Column]]) -> F.Column:
    """Name of the first rule a line fails, or null when it passes all."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def keep_first_in_file_order(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key, without its place: the earliest by (file path, row position)."""
    cols = [c for c in df.columns if c not in (*key, "_file", "_row")]
    order = F.struct(F.col("_file"), F.col("_row"))
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*cols), order).alias("_first"))
    return picked.select(*key, "_first.*")


def clean_lines(raw: DataFrame, rules: list[tuple[str, F.Column]], pushdown: F.Column | None = None) -> DataFrame:
    """Apply a rule set and file-order de-duplication to raw lines.

    ``raw`` must carry ``_file`` and ``_row`` (see ``read_table``).  The
    result has the raw columns, a bigint ``customer_id`` and ``line_total``.
    ``pushdown`` is an optional filter implied by the rules (see ``prefilter``).
    """
    if pushdown is not None:
        raw = raw.where(pushdown)
    passing = raw.where(first_failing_rule(rules).isNull())
    # Joins on the customer ask for this filter.  With it in place from the start, all parts of
    # a job that read the cleaned lines share one shuffle of them.
    passing = whole_customer_id(passing).where(F.col("customer_id").isNotNull())
    deduped = keep_first_in_file_order(passing, LINE_KEY)
    return deduped.select(*LINE_COLUMNS, (F.col("quantity") * F.col("unit_price")).alias("line_total"))


def drop_report(raw: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """Rows lost per successive rule, duplicates last: step, rule, dropped, remaining."""
    spark = raw.sparkSession
    tagged = raw.withColumn("_rule", first_failing_rule(rules))
    passing = whole_customer_id(tagged.where(F.col("_rule").isNull()))
    dup = (passing.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("dropped"))
           .withColumn("rule", F.lit("duplicate_line")))
    per_rule = tagged.where(F.col("_rule").isNotNull()).groupBy(F.col("_rule").alias("rule")) \
        .agg(F.count(F.lit(1)).alias("dropped"))
    names = [(i + 1, name) for i, (name, _) in enumerate(rules)] + [(len(rules) + 1, "duplicate_line")]
    steps = spark.createDataFrame(names, "step int, rule string")
    total = raw.agg(F.count(F.lit(1)).alias("_total"))
    counts = per_rule.unionByName(dup.select("rule", "dropped"))
    table = (steps.join(counts, "rule", "left")
             .withColumn("dropped", F.coalesce(F.col("dropped"), F.lit(0)).cast("long"))
             .join(F.broadcast(total), how="inner"))
    # Running total over at most a handful of steps: a tiny, bounded window.
    run = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return table.select("step", "rule", "dropped",
                        (F.col("_total") - F.sum("dropped").over(run)).cast("long").alias("remaining"))
