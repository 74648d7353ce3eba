"""Clickstream and offer jobs: sessions, the current item table, category
hierarchy, catalogue and category analytics, approximate daily counts,
recommendation features, bestseller baselines and ranking metrics.

The training window is days 1..120 counted from the day of the first
event; the test window is days 121..135.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import ordered_scan, rank_within
from ledgerlight.functions.quantiles import quantile_row
from ledgerlight.operators import clickstream as cs, item_neighbours
from ledgerlight.session import job_dir
from ledgerlight.sources.io import write_parquet
from ledgerlight.sources.tables import read_table


def events(spark: SparkSession, src: str) -> DataFrame:
    return cs.clean_events(read_table(spark, src, "site_events"))


def item_snapshot(spark: SparkSession, src: str) -> DataFrame:
    return cs.item_table(cs.latest_properties(read_table(spark, src, "item_props")))


def clickstream_sessions(spark: SparkSession, src: str) -> DataFrame:
    s = cs.sessions(events(spark, src))
    return s.select("visitorid", F.col("session_start").cast("long"), F.col("session_end").cast("long"),
                    F.col("n_events").cast("long"), F.col("n_items").cast("long"),
                    F.col("n_viewed_items").cast("long"), "has_transaction")


def merge_item_properties(spark: SparkSession, log: DataFrame, table_dir: str) -> DataFrame:
    """Upsert a property log into the long item-property table at ``table_dir``.

    The table keeps, per (itemid, property), the newest value; merging the
    same log again changes nothing and newer rows replace only older
    values.  Each merge writes a new numbered version and leaves older
    versions readable.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(jvm_path):
        versions = sorted(int(st.getPath().getName()[1:]) for st in fs.listStatus(jvm_path)
                          if st.getPath().getName().startswith("v") and st.getPath().getName()[1:].isdigit()
                          and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    incoming = log.where(F.col("property").isin(cs.SNAPSHOT_PROPERTIES)).select("itemid", "property", "value",
                                                                              "timestamp")
    if versions:
        current = spark.read.parquet(f"{table_dir}/v{versions[-1]}")
        incoming = current.unionByName(incoming)
    merged = cs.latest_properties(incoming)
    return write_parquet(merged, f"{table_dir}/v{(versions[-1] + 1) if versions else 0}", ["itemid", "property"])


def item_property_snapshot(spark: SparkSession, src: str) -> DataFrame:
    """Merge the property log into the item table and return one row per item."""
    table_dir = f"{job_dir(spark, 'item_property_snapshot', src)}/properties"
    merged = merge_item_properties(spark, read_table(spark, src, "item_props"), table_dir)
    return cs.item_table(merged)


def category_depth(spark: SparkSession, src: str) -> DataFrame:
    return cs.category_levels(read_table(spark, src, "category_tree"))


def _item_counts(ev: DataFrame) -> DataFrame:
    return ev.groupBy("itemid").agg(
        F.count_if(F.col("event") == "view").alias("views"),
        F.count_if(F.col("event") == "addtocart").alias("carts"),
        F.count_if(F.col("event") == "transaction").alias("transactions"))


def catalog_quadrants(spark: SparkSession, src: str) -> DataFrame:
    counts = _item_counts(events(spark, src)).where(F.col("views") > 0).withColumn(
        "conversion", F.col("transactions") / F.col("views"))
    counts = counts.join(item_snapshot(spark, src).select("itemid", "category_id"), "itemid", "left").persist()
    med_v = quantile_row(counts.withColumn("_v", F.col("views").cast("double")), "_v", {"_mv": 0.5})
    med_c = quantile_row(counts, "conversion", {"_mc": 0.5})
    j = counts.join(F.broadcast(med_v), how="inner").join(F.broadcast(med_c), how="inner")
    hv, hc = F.col("views") >= F.col("_mv"), F.col("conversion") >= F.col("_mc")
    quad = (F.when(hv & hc, "Stars").when(~hv & hc, "Hidden Gems").when(hv & ~hc, "Browsers Picks")
            .otherwise("Dead Stock"))
    ranked = rank_within(j.select("itemid", "views", "transactions", "conversion", "category_id",
                                  quad.alias("quadrant")),
                         [F.col("transactions").desc(), F.col("itemid").asc()], (), "txn_rank")
    return ranked.select("itemid", F.col("views").cast("long"), F.col("transactions").cast("long"), "conversion",
                         "category_id", "quadrant", F.col("txn_rank").cast("int"))


def category_event_counts(spark: SparkSession, src: str) -> DataFrame:
    ev = events(spark, src).join(item_snapshot(spark, src).select("itemid", "category_id"), "itemid", "left")
    agg = ev.groupBy("category_id").agg(
        F.count_if(F.col("event") == "view").alias("views"),
        F.count_if(F.col("event") == "addtocart").alias("carts"),
        F.count_if(F.col("event") == "transaction").alias("transactions"),
        F.count_distinct("itemid").alias("n_items"))
    def rate(c):
        return F.when(F.col("views") > 0, F.col(c) / F.col("views")).otherwise(0.0)
    return agg.select("category_id", F.col("views").cast("long"), F.col("carts").cast("long"),
                      F.col("transactions").cast("long"), F.col("n_items").cast("long"),
                      rate("carts").alias("cart_rate"), rate("transactions").alias("purchase_rate"))


def similar_items(spark: SparkSession, src: str) -> DataFrame:
    """The ten items most alike to each item by the visitors they share."""
    return item_neighbours.similar_items(events(spark, src))


def shop_order_values(spark: SparkSession, src: str) -> DataFrame:
    """Every order at the prices in force when it was placed; the mean order value per day is written.

    A price holds from its time on; before an item's first price that one counts.
    """
    prices = read_table(spark, src, "item_props").where("property = '790'").select(
        "itemid", "timestamp", cs.price_of(F.col("value")).alias("price")).dropna()
    # One short list per item, as prices are logged weekly.
    history = prices.groupBy("itemid", "timestamp").agg(F.min("price").alias("price")).groupBy("itemid").agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "price"))).alias("prices"))
    sales = events(spark, src).where("event = 'transaction'").join(history, "itemid", "left")
    earlier = F.filter("prices", lambda p: p["timestamp"] <= F.col("timestamp"))
    price = F.coalesce(F.get(earlier, F.size(earlier) - 1), F.get("prices", F.lit(0)))["price"]
    alone = F.when(F.col("transactionid").isNull(), F.col("timestamp"))
    orders = sales.withColumn("price", price).groupBy("visitorid", "transactionid", alone.alias("alone")).agg(
        F.min("timestamp").alias("order_ts"), F.count("*").alias("n_items"), F.count("price").alias("n_priced"),
        F.sum("price").alias("order_value")).drop("alone")
    out = job_dir(spark, "shop_order_values", src)
    orders = write_parquet(orders, f"{out}/orders", ["order_ts", "visitorid"])
    write_parquet(orders.groupBy(cs.utc_day(F.col("order_ts")).alias("day")).agg(
        F.count("*").alias("orders"), F.avg("order_value").alias("mean_order_value")), f"{out}/daily", ["day"])
    return orders


def daily_visitors_approx(spark: SparkSession, src: str) -> DataFrame:
    raw = read_table(spark, src, "site_events")
    agg = raw.groupBy(cs.utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("visitorid", 0.01).alias("visitors_approx"),
        F.approx_count_distinct(F.when(F.col("event") == "transaction", F.col("visitorid")), 0.01)
        .alias("buyers_approx"))
    return agg.select("day", F.col("events").cast("long"), F.col("visitors_approx").cast("long"),
                      F.col("buyers_approx").cast("long"))


def item_view_quantiles_approx(spark: SparkSession, src: str) -> DataFrame:
    raw = read_table(spark, src, "site_events").where(F.col("event") == "view")
    per = raw.groupBy("itemid").agg(F.count(F.lit(1)).alias("views"))
    probs = [0.5, 0.9, 0.99, 0.999]
    agg = per.agg(F.count(F.lit(1)).alias("n_items"),
                  F.percentile_approx("views", probs, 100000).alias("_q"))
    return agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                             F.col("_q").alias("value"))).alias("z"), "n_items") \
        .select(F.col("z.p").alias("p"), F.col("n_items").cast("long"), F.col("z.value").cast("long").alias("value"))


# --- recommendation features and baselines -----------------------------------

def _train_test(spark: SparkSession, src: str):
    return cs.split_windows(events(spark, src))


def offer_user_features(spark: SparkSession, src: str) -> DataFrame:
    ev = events(spark, src).persist()
    train, _, w = cs.split_windows(ev)
    snap = item_snapshot(spark, src).select("itemid", "category_id")
    base = train.groupBy("visitorid").agg(
        F.count_if(F.col("event") == "view").alias("user_total_views"),
        F.count_if(F.col("event") == "addtocart").alias("user_total_addtocarts"),
        F.count_if(F.col("event") == "transaction").alias("user_total_transactions"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.max("train_end").alias("_end"))
    fav = (train.where(F.col("event") == "view").join(snap, "itemid").where(F.col("category_id").isNotNull())
           .groupBy("visitorid", "category_id").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy("visitorid").agg(F.max_by("category_id", F.struct(F.col("_n"), -F.col("category_id")))
                                     .alias("user_favorite_category")))
    sess = cs.sessions(ev).join(F.broadcast(w), how="inner").where(F.col("session_start") < F.col("train_end")) \
        .groupBy("visitorid").agg(F.avg("n_viewed_items").alias("user_avg_session_items"))
    out = base.join(fav, "visitorid", "left").join(sess, "visitorid", "left")
    return out.select(
        "visitorid", F.col("user_total_views").cast("long"), F.col("user_total_addtocarts").cast("long"),
        F.col("user_total_transactions").cast("long"),
        F.when(F.col("user_total_views") > 0, F.col("user_total_transactions") / F.col("user_total_views"))
        .otherwise(0.0).alias("user_transaction_rate"),
        ((F.col("_last") - F.col("_first")) / cs.DAY_MS).alias("user_days_active"),
        F.col("user_favorite_category").cast("long"),
        ((F.col("_end") - F.col("_last")) / 3_600_000).alias("user_recency_hours"),
        F.col("user_avg_session_items").cast("double"))


def offer_item_features(spark: SparkSession, src: str) -> DataFrame:
    train, _, w = _train_test(spark, src)
    snap = item_snapshot(spark, src)
    depth = category_depth(spark, src).select(F.col("categoryid").alias("category_id"), "depth")
    counts = train.groupBy("itemid").agg(
        F.count_if(F.col("event") == "view").alias("_v"), F.count_if(F.col("event") == "transaction").alias("_t"),
        F.max(F.when(F.col("event") == "view", F.col("timestamp"))).alias("_lv"))
    items = counts.select("itemid").unionByName(snap.select("itemid")).distinct()
    j = (items.join(counts, "itemid", "left").join(snap, "itemid", "left").join(F.broadcast(depth), "category_id", "left")
         .join(F.broadcast(w), how="inner"))
    v, t = F.coalesce("_v", F.lit(0)), F.coalesce("_t", F.lit(0))
    return j.select("itemid", v.cast("long").alias("item_total_views_global"),
                    t.cast("long").alias("item_total_transactions_global"),
                    F.when(v > 0, t / v).otherwise(0.0).alias("item_conversion_rate"),
                    F.col("category_id").alias("item_category_id"), F.col("available").alias("item_is_available"),
                    F.col("depth").alias("item_category_depth"),
                    ((F.col("train_end") - F.col("_lv")) / cs.DAY_MS).alias("item_recency_days"))


def offer_pair_features(spark: SparkSession, src: str) -> DataFrame:
    """What each visitor did with each item before the test window, for re-ranking and for carts left unbought."""
    train, _, _ = _train_test(spark, src)

    def last(event: str) -> F.Column:
        return F.max(F.when(F.col("event") == event, F.col("timestamp")))
    pairs = train.groupBy("visitorid", "itemid").agg(
        F.count_if(F.col("event") == "view").alias("views"), F.count_if(F.col("event") == "addtocart").alias("carts"),
        F.count_if(F.col("event") == "transaction").alias("sales"), last("addtocart").alias("carted_at"),
        last("transaction").alias("bought_at")).join(
        item_snapshot(spark, src).select("itemid", "category_id"), "itemid", "left")
    by_category = pairs.where(F.col("category_id").isNotNull()).groupBy("visitorid", "category_id").agg(
        F.sum("views").alias("seen"), F.sum("sales").alias("bought"))
    favourite = by_category.where(F.col("seen") > 0).groupBy("visitorid").agg(
        F.max_by("category_id", F.struct(F.col("seen"), -F.col("category_id"))).alias("favourite"))
    affinity = F.when(F.col("seen") > 0, F.col("bought") / F.col("seen")).otherwise(0.0)
    return pairs.join(by_category, ["visitorid", "category_id"], "left").join(favourite, "visitorid", "left").select(
        "visitorid", "itemid", F.col("views").alias("user_item_views"), F.col("carts").alias("user_item_addtocarts"),
        F.when(F.col("category_id").isNotNull(), affinity).alias("user_category_affinity"),
        F.coalesce(F.col("category_id") == F.col("favourite"), F.lit(False)).cast("int").alias("category_match"),
        F.coalesce(F.col("carted_at") > F.col("bought_at"), F.col("carted_at").isNotNull()).cast("int")
        .alias("item_in_user_cart"))


def bestsellers(train: DataFrame, k: int, last_days: int | None = None) -> DataFrame:
    """Top-k items by transaction events (ties by itemid), optionally in the last days of train."""
    rows = train.where(F.col("event") == "transaction")
    if last_days is not None:
        rows = rows.where(F.col("timestamp") >= F.col("train_end") - last_days * cs.DAY_MS)
    counts = rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("_sales"))
    top = counts.orderBy(F.col("_sales").desc(), F.col("itemid").asc()).limit(k)
    return rank_within(top, [F.col("_sales").desc(), F.col("itemid").asc()], (), "rank").select(
        "itemid", F.col("rank").cast("int"), "_sales")


def bestseller_fallback(spark: SparkSession, src: str) -> DataFrame:
    train, _, _ = _train_test(spark, src)
    top = bestsellers(train, 20, last_days=30)
    items = top.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "itemid"))),
                                lambda s: s["itemid"]).alias("items"))
    cold = train.groupBy("visitorid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n").between(1, 4))
    return cold.join(F.broadcast(items), how="inner").select("visitorid", "items", F.lit(True).alias("is_cold_start"))


def active_visitors(train: DataFrame) -> DataFrame:
    """Visitors with at least 5 views or any add-to-cart or transaction."""
    per = train.groupBy("visitorid").agg(F.count_if(F.col("event") == "view").alias("_v"),
                                         F.count_if(F.col("event") != "view").alias("_o"))
    return per.where((F.col("_v") >= 5) | (F.col("_o") > 0)).select("visitorid")


def visitor_metrics(recs: DataFrame, relevant: DataFrame, k: int = 5) -> DataFrame:
    """Precision, recall, hit and NDCG at k of each evaluated visitor's ranked list.

    ``recs``: (visitorid, rank, itemid); ``relevant``: (visitorid, itemid)
    distinct, for the visitors being evaluated.
    """
    rel_n = relevant.groupBy("visitorid").agg(F.count(F.lit(1)).alias("_rel"))
    hits = recs.where(F.col("rank") <= k).join(relevant.withColumn("_hit", F.lit(1)), ["visitorid", "itemid"], "inner")
    per_hits = hits.groupBy("visitorid").agg(F.count(F.lit(1)).alias("_hits"),
                                              F.sum(1 / F.log2(F.col("rank") + 1)).alias("_dcg"))
    idcg = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("_rel"))), F.lit(0.0),
                       lambda acc, p: acc + 1 / F.log2(p + 1))
    return rel_n.join(per_hits, "visitorid", "left").select(
        "visitorid", (F.coalesce("_hits", F.lit(0)) / k).alias("precision"),
        (F.coalesce("_hits", F.lit(0)) / F.col("_rel")).alias("recall"),
        (F.coalesce("_hits", F.lit(0)) > 0).cast("double").alias("hit"),
        (F.coalesce("_dcg", F.lit(0.0)) / idcg).alias("ndcg"))


def ranking_metrics(recs: DataFrame, relevant: DataFrame, k: int = 5) -> DataFrame:
    """Means of ``visitor_metrics`` over all evaluated visitors."""
    return visitor_metrics(recs, relevant, k).agg(
        F.count(F.lit(1)).cast("long").alias("n_visitors"), F.avg("precision").alias("precision_at_5"),
        F.avg("recall").alias("recall_at_5"), F.avg("hit").alias("hit_rate_at_5"), F.avg("ndcg").alias("ndcg_at_5"))


def offer_baseline_metrics(spark: SparkSession, src: str) -> DataFrame:
    train, test, _ = _train_test(spark, src)
    top = bestsellers(train, 5).select("itemid", "rank")
    buyers = test.where(F.col("event") == "transaction").join(active_visitors(train), "visitorid", "left_semi")
    relevant = buyers.select("visitorid", "itemid").distinct()
    recs = relevant.select("visitorid").distinct().join(F.broadcast(top), how="inner")
    return ranking_metrics(recs, relevant)
