"""Web captures judged by the list entries that were active when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlight.llm.columns import once

OPEN_END = "9999-12-31"


def list_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of dated list changes.

    ``changes`` has entry (a host such as ``example.org``, or a host and the
    beginning of a path such as ``example.org/shop``), category, action (``add``
    or ``remove``) and changed_at.  An entry is active from its addition until
    the next change of that entry and category; of changes at the same moment a
    removal counts.  Returns entry, category, valid_from, valid_to (exclusive).
    Changes with a null entry, action or time have no effect.
    """
    clean = changes.select(F.lower(F.regexp_replace("entry", "/+$", "")).alias("entry"),
                           F.coalesce("category", F.lit("")).alias("category"), "action",
                           F.col("changed_at").cast("timestamp").alias("valid_from"))
    moments = clean.where("entry <> '' and valid_from is not null and action in ('add', 'remove')").groupBy(
        "entry", "category", "valid_from").agg(F.max("action").alias("action"))
    following = F.lead("valid_from").over(Window.partitionBy("entry", "category").orderBy("valid_from"))
    return moments.withColumn(
        "valid_to", F.coalesce(following, F.lit(OPEN_END).cast("timestamp"))).where("action = 'add'").drop("action")


def url_keys(url: Column) -> Column:
    """List entries that cover a URL: every suffix of its host, and the host with every beginning of its path."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"^(?i)[a-z][a-z0-9+.-]*://", ""), r"[?#].*$", "")

    def suffixes(labels: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))

    def beginnings(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))

    def keys(parts: Column) -> Column:
        host = F.regexp_replace(F.regexp_replace(F.get(parts, 0), r"^.*@", ""), r"(:\d*|\.)$", "")
        path = F.filter(F.slice(parts, 2, F.size(parts)), lambda x: x != "")
        return F.concat(once(F.split(host, r"\."), suffixes), once(F.concat(F.array(host), path), beginnings))
    return F.array_distinct(F.filter(once(F.split(F.lower(rest), "/"), keys), lambda x: x != ""))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each capture was listed when it was fetched.

    ``captures`` has capture_id, url and fetched_at.  Returns one row per input
    row: these three, listed, entry, category and valid_from of the longest
    matching entry (of equal ones the latest, then the first category).  Without
    a url or time a capture is not listed.  Each distinct url and time is looked
    up once; the join is on single entries, so a large host is split like any
    other skewed key.
    """
    moments = captures.select("url", F.col("fetched_at").cast("timestamp").alias("fetched_at")).where(
        "url is not null and fetched_at is not null").distinct()
    looked_up = moments.withColumn("entry", F.explode(url_keys(F.col("url"))))
    active = looked_up.join(list_intervals(changes), "entry").where("fetched_at >= valid_from and fetched_at < valid_to")
    order = F.struct(-F.length("entry"), -F.unix_micros("valid_from"), "category")
    verdicts = active.groupBy("url", "fetched_at").agg(
        F.min_by(F.struct("entry", "category", "valid_from"), order).alias("match"))
    return captures.select("capture_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at")).join(
        verdicts, ["url", "fetched_at"], "left").select(
        "capture_id", "url", "fetched_at", F.col("match").isNotNull().alias("listed"), "match.entry",
        "match.category", "match.valid_from")
