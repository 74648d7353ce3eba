"""Clickstream building blocks: event cleaning, days, windows, sessions,
the current item table and the category hierarchy.

Visitor 17 is a crawler with a tenth of all rows, so per-visitor
sequences go through the distributed ordered scan, and per-visitor
counts through partial aggregation; nothing is windowed by visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import ordered_scan
from ledgerlight.session import checkpoint_dir

KINDS = ["view", "addtocart", "transaction"]
WEIGHTS = {"view": 1, "addtocart": 2, "transaction": 3}
DAY_MS = 86_400_000
SESSION_GAP_MS = 1_800_000
TRAIN_DAYS = 120
TEST_DAYS = 15


def clean_events(events: DataFrame) -> DataFrame:
    """Trim and lower-case event names, keep the three kinds, drop exact repeats."""
    norm = events.withColumn("event", F.lower(F.trim(F.col("event"))))
    return norm.where(F.col("event").isin(KINDS)).dropDuplicates()


def utc_day(ms: F.Column) -> F.Column:
    """Calendar date (UTC) of a millisecond epoch, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / DAY_MS).cast("int"))


def windows(events: DataFrame) -> DataFrame:
    """One-row table: start of day 1, end of train (day 120) and end of test (day 135), in ms."""
    return events.agg((F.floor(F.min("timestamp") / DAY_MS) * DAY_MS).cast("long").alias("day1_ms")).select(
        "day1_ms", (F.col("day1_ms") + TRAIN_DAYS * DAY_MS).alias("train_end"),
        (F.col("day1_ms") + (TRAIN_DAYS + TEST_DAYS) * DAY_MS).alias("test_end"))


def split_windows(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train events, test events, window row)."""
    w = windows(events)
    tagged = events.join(F.broadcast(w), how="inner")
    train = tagged.where(F.col("timestamp") < F.col("train_end")).drop("day1_ms", "test_end")
    test = tagged.where((F.col("timestamp") >= F.col("train_end")) & (F.col("timestamp") < F.col("test_end"))) \
        .drop("day1_ms", "test_end")
    return train, test, w


def sessions(events: DataFrame) -> DataFrame:
    """Sessions per visitor split by more than 30 minutes of inactivity."""
    order = ["timestamp", "itemid", "event", "transactionid"]
    base = events.select("visitorid", *order)
    numbered = ordered_scan(base, order, ["visitorid"], gap=("timestamp", SESSION_GAP_MS))
    return numbered.groupBy("visitorid", F.col("cum_gaps").alias("_sid")).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("itemid").alias("n_items"),
        F.count_distinct(F.when(F.col("event") == "view", F.col("itemid"))).alias("n_viewed_items"),
        F.max(F.col("event") == "transaction").alias("has_transaction")).drop("_sid")


SNAPSHOT_PROPERTIES = ["categoryid", "available", "790"]


def latest_properties(log: DataFrame) -> DataFrame:
    """Newest value per (itemid, property) for the snapshot properties (long form)."""
    rows = log.where(F.col("property").isin(SNAPSHOT_PROPERTIES))
    return rows.groupBy("itemid", "property").agg(
        F.max_by("value", F.struct("timestamp", "value")).alias("value"), F.max("timestamp").alias("timestamp"))


def price_of(value: F.Column) -> F.Column:
    """Price from a logged value such as n15360.000, in thousandths; null if it is no number."""
    return F.regexp_replace(F.trim(value), "^n", "").try_cast("double") / 1000


def item_table(latest: DataFrame) -> DataFrame:
    """Pivot the newest properties into one row per item."""
    def pick(p):
        return F.max(F.when(F.col("property") == p, F.col("value")))
    wide = latest.groupBy("itemid").agg(
        pick("categoryid").alias("_cat"), pick("available").alias("_av"), pick("790").alias("_price"),
        F.max("timestamp").alias("snapshot_ts"))
    avail = F.trim(F.col("_av")).try_cast("int")
    return wide.select("itemid", F.trim(F.col("_cat")).try_cast("bigint").alias("category_id"),
                       F.when(avail.isin(0, 1), avail).alias("available"), price_of(F.col("_price")).alias("price"),
                       F.col("snapshot_ts").cast("long"))


def category_levels(tree: DataFrame) -> DataFrame:
    """Depth, root, orphan flag and path of each category by level-wise expansion.

    Level 1 holds roots (no parent, or a parent missing from the table);
    each round joins the previous level to its children.  Categories on a
    parent cycle are never reached and get null depth, root and path.
    """
    checkpoint_dir(tree.sparkSession)
    nodes = tree.select("categoryid", F.col("parentid").cast("bigint").alias("parent")).dropDuplicates(["categoryid"])
    ids = nodes.select(F.col("categoryid").alias("parent"), F.lit(True).alias("_known"))
    tagged = nodes.join(ids, "parent", "left").withColumn("_known", F.coalesce("_known", F.lit(False))).persist()
    level = tagged.where(~F.col("_known")).select(
        "categoryid", F.lit(1).alias("depth"), F.col("categoryid").alias("root_id"),
        F.array(F.col("categoryid")).alias("path"))
    edges = tagged.where(F.col("_known")).select("categoryid", "parent")
    found = level
    while True:
        parents = level.select(F.col("categoryid").alias("parent"), "depth", "root_id", "path")
        nxt = edges.join(parents, "parent").select(
            "categoryid", (F.col("depth") + 1).alias("depth"), "root_id",
            F.concat("path", F.array("categoryid")).alias("path"))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        found = found.unionByName(nxt)
        level = nxt
    orphan = tagged.select("categoryid", (F.col("parent").isNotNull() & ~F.col("_known")).alias("orphan"))
    return orphan.join(found, "categoryid", "left").select(
        "categoryid", F.col("depth").cast("int"), F.col("root_id").cast("bigint"), "orphan", "path")
