"""Send-time jobs: campaign funnel and best slots per RFM segment, event
features, the open-probability model, 168-slot recommendations and their
evaluation on held-out sends.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import rank_within
from ledgerlight.functions.quantiles import quantile_row
from ledgerlight.operators import evaluation as ev, sendtime as st
from ledgerlight.operators.features import SEND_FEATURES
from ledgerlight.plans import retail
from ledgerlight.session import job_dir, model_dir
from ledgerlight.sources.io import path_exists, spread, write_parquet
from ledgerlight.sources.tables import read_table


def sends(spark: SparkSession, src: str) -> DataFrame:
    return st.unique_sends(read_table(spark, src, "campaign_sends"))


def _segments(spark: SparkSession, src: str) -> DataFrame:
    return retail.rfm_segments(spark, src).select("customer_id", "segment")


def engagement_funnel(spark: SparkSession, src: str) -> DataFrame:
    s = sends(spark, src).join(_segments(spark, src), "customer_id", "left").withColumn(
        "segment", F.coalesce("segment", F.lit("Unsegmented")))
    agg = s.groupBy("segment").agg(F.count(F.lit(1)).alias("sent"), F.sum("opened").alias("opened"),
                                   F.sum("clicked").alias("clicked"), F.sum("purchased").alias("purchased"))

    def rate(a, b):
        return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).cast("double")

    return agg.select("segment", *[F.col(c).cast("long") for c in ("sent", "opened", "clicked", "purchased")],
                      rate("opened", "sent").alias("open_rate"), rate("clicked", "opened").alias("click_rate"),
                      rate("purchased", "clicked").alias("purchase_rate"))


def _slotted(df: DataFrame) -> DataFrame:
    return df.withColumns({"send_dow": F.weekday("send_datetime").cast("int"),
                           "send_hour": F.hour("send_datetime").cast("int")})


def best_observed_slot(spark: SparkSession, src: str) -> DataFrame:
    s = _slotted(sends(spark, src)).join(_segments(spark, src), "customer_id", "inner")
    b = st.best_slot(s, ["segment"])
    return b.select("segment", "send_dow", "send_hour", F.col("n_sends").cast("long"), "open_rate")


def slot_stability(spark: SparkSession, src: str) -> DataFrame:
    s = _slotted(sends(spark, src)).withColumn("_us", F.unix_micros(F.col("send_datetime").cast("timestamp"))
                                                .cast("double")).persist()
    med = quantile_row(s, "_us", {"_med": 0.5})
    halves = s.join(F.broadcast(med), how="inner").withColumn(
        "_half", F.when(F.col("_us") <= F.col("_med"), "early").otherwise("late"))
    best = st.best_slot(halves, ["customer_id", "_half"])
    early = best.where(F.col("_half") == "early").select("customer_id", F.struct("send_dow", "send_hour").alias("_e"))
    late = best.where(F.col("_half") == "late").select("customer_id", F.struct("send_dow", "send_hour").alias("_l"))
    both = early.join(late, "customer_id")
    return both.agg(F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("_e") == F.col("_l")).alias("n_same")) \
        .select(F.col("n_customers").cast("long"), F.col("n_same").cast("long"),
                F.coalesce(F.try_divide(F.col("n_same"), F.col("n_customers")), F.lit(0.0)).cast("double")
                .alias("stability"))


def segment_opportunity(spark: SparkSession, src: str) -> DataFrame:
    seg = _segments(spark, src).groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"))
    funnel = engagement_funnel(spark, src).where(F.col("segment") != "Unsegmented").select("segment", "open_rate")
    j = funnel.join(seg, "segment").withColumn("priority", F.col("n_customers") * (1 - F.col("open_rate")))
    ranked = rank_within(j, [F.col("priority").desc(), F.col("segment").asc()], (), "rank")
    return ranked.select(F.col("rank").cast("int"), "segment", F.col("n_customers").cast("long"), "open_rate",
                         "priority")


def send_target_lookup(spark: SparkSession, src: str) -> DataFrame:
    ids = read_table(spark, src, "campaign_sends").select("customer_id").distinct()
    feats = retail.send_features_lazy(spark, src).select("customer_id", "frequency", "recency_days")
    j = ids.join(feats, "customer_id", "left").join(feats.select("customer_id", F.lit(1).alias("_f")),
                                                    "customer_id", "left")
    status = (F.when(F.col("_f").isNull(), "customer_not_found").when(F.col("frequency") < 5, "insufficient_history")
              .otherwise("ok"))
    return j.select("customer_id", status.alias("status"), "frequency", "recency_days")


def campaign_contract_checks(spark: SparkSession, src: str) -> DataFrame:
    raw = read_table(spark, src, "campaign_sends")
    h, d = F.col("send_hour"), F.col("send_dow")
    flags = ["opened", "clicked", "purchased"]
    rules = {
        "customer_id_null": F.col("customer_id").isNull(),
        "send_hour_out_of_range": ~F.coalesce(h.between(0, 23), F.lit(False)),
        "send_dow_out_of_range": ~F.coalesce(d.between(0, 6), F.lit(False)),
        "hour_mismatch": ~F.coalesce(h == F.hour("send_datetime"), F.lit(False)),
        "dow_mismatch": ~F.coalesce(d == F.weekday("send_datetime"), F.lit(False)),
        "flag_not_binary": ~F.coalesce(F.col(flags[0]).isin(0, 1) & F.col(flags[1]).isin(0, 1)
                                       & F.col(flags[2]).isin(0, 1), F.lit(False)),
        "click_without_open": F.coalesce((F.col("clicked") == 1) & (F.col("opened") != 1), F.lit(False)),
        "purchase_without_click": F.coalesce((F.col("purchased") == 1) & (F.col("clicked") != 1), F.lit(False)),
        "channel_not_email": ~F.coalesce(F.col("channel") == "email", F.lit(False)),
    }
    agg = raw.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(c).alias(n) for n, c in rules.items()])
    rep = raw.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_c")).agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("campaign_id_repeated"))
    j = agg.join(rep, how="inner")
    names = ["campaign_id_repeated", *rules]
    return j.select("_total", F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long")
                                                           .alias("violations")) for n in names])).alias("r")) \
        .select("r.rule", "r.violations", F.col("_total").cast("long").alias("total_rows"),
                (F.col("r.violations") == 0).alias("passed"))


def event_frame(spark: SparkSession, src: str) -> DataFrame:
    """Sends with recomputed slot, joined to customer features, with slot features and label."""
    s = _slotted(sends(spark, src))
    feats = retail.send_features_lazy(spark, src)
    j = st.slot_features(s.select("campaign_id", "customer_id", "send_datetime", "send_hour", "send_dow",
                                  "opened").join(feats, "customer_id", "inner"))
    return j.select("campaign_id", "customer_id", "send_datetime", "send_hour", "send_dow", *SEND_FEATURES,
                    *st.SLOT_FEATURES, F.col("opened").cast("int"))


def send_time_event_features(spark: SparkSession, src: str) -> DataFrame:
    """Write the labelled event table and a table of log-quality counts."""
    out = job_dir(spark, "send_time_event_features", src)
    raw = sends(spark, src)
    checks = raw.agg(
        F.count_if(F.col("send_hour") != F.hour("send_datetime")).alias("hour_mismatch"),
        F.count_if(~F.col("send_dow").eqNullSafe(F.weekday("send_datetime"))).alias("dow_mismatch"),
        F.count_if((F.col("clicked") == 1) & (F.col("opened") != 1)).alias("click_without_open"),
        F.count_if((F.col("purchased") == 1) & (F.col("clicked") != 1)).alias("purchase_without_click"))
    write_parquet(checks, f"{out}/log_checks")
    return write_parquet(event_frame(spark, src), f"{out}/events", ["customer_id", "campaign_id"])


# --- model ------------------------------------------------------------------------

def _model_dir(spark: SparkSession, src: str) -> str:
    return model_dir(spark, "send_time_model", src)


def train_send_model(spark: SparkSession, src: str) -> DataFrame:
    """Split, fit, calibrate, evaluate and save; returns scored test sends."""
    out = _model_dir(spark, src)
    events = event_frame(spark, src)
    split = write_parquet(st.time_split(events), f"{out}/split", ["part", "customer_id"])
    counts = {r["part"]: r["n"] for r in split.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    for part in ("train", "validation", "test"):
        if not counts.get(part):
            raise ValueError(f"time split produced an empty {part} part")
    train = spread(split.where(F.col("part") == "train"), "campaign_id").persist()
    model = st.fit_open_model(train)
    val = st.raw_probability(model, split.where(F.col("part") == "validation"))
    calibrator = st.fit_calibrator(val)
    model.write().overwrite().save(f"{out}/model")
    calibrator.write().overwrite().save(f"{out}/calibrator")
    test = split.where(F.col("part") == "test")
    scored = write_parquet(st.calibrate(calibrator, st.raw_probability(model, test)), f"{out}/test_scored",
                           ["customer_id", "campaign_id"])
    logit = st.fit_logistic(train, ["send_hour", "send_dow"])
    lscored = st.raw_probability(logit, test.withColumn("label", F.col("opened").cast("double")), "logit_p")
    rate = train.agg(F.avg("opened").alias("_rate"))
    rnd = F.pmod(F.xxhash64(F.lit("uniform"), F.col("campaign_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    long_form = (scored.select("campaign_id", F.lit("model").alias("model_name"), F.col("p_open").alias("score"),
                               F.col("opened").alias("label"))
                 .unionByName(lscored.select("campaign_id", F.lit("logistic").alias("model_name"),
                                             F.col("logit_p").alias("score"), F.col("opened").alias("label")))
                 .unionByName(scored.select("campaign_id", F.lit("random").alias("model_name"), rnd.alias("score"),
                                            F.col("opened").alias("label")))
                 .unionByName(scored.join(F.broadcast(rate), how="inner").select(
                     "campaign_id", F.lit("training_rate").alias("model_name"), F.col("_rate").alias("score"),
                     F.col("opened").alias("label")))).persist()
    quality = ev.auc_and_ap(long_form, ["model_name"]).join(
        long_form.groupBy("model_name").agg(F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier")),
        "model_name")
    write_parquet(quality, f"{out}/metrics", ["model_name"])
    write_parquet(ev.roc_points_at(long_form.where(F.col("model_name") == "model"), ["model_name"],
                                   [k / 10 for k in range(11)]), f"{out}/roc_points")
    return scored


def load_send_model(spark: SparkSession, src: str) -> tuple[PipelineModel, PipelineModel, DataFrame]:
    """The saved model, calibrator and scored test sends; trains them when missing."""
    out = _model_dir(spark, src)
    if not (path_exists(spark, f"{out}/calibrator") and path_exists(spark, f"{out}/test_scored")):
        train_send_model(spark, src)
    return (PipelineModel.load(f"{out}/model"), PipelineModel.load(f"{out}/calibrator"),
            spark.read.parquet(f"{out}/test_scored"))


def send_time_model_training(spark: SparkSession, src: str) -> DataFrame:
    return train_send_model(spark, src).select("campaign_id", F.col("opened").cast("int"), "p_open")


def _score_grid(spark: SparkSession, src: str, customers: DataFrame) -> DataFrame:
    model, calibrator, _ = load_send_model(spark, src)
    grid = st.slot_grid(customers)
    return st.calibrate(calibrator, st.raw_probability(model, grid))


def send_slot_recommendations(spark: SparkSession, src: str) -> DataFrame:
    """Top three of 168 slots per customer; also writes each customer's 7 x 24 matrix."""
    out = job_dir(spark, "send_slot_recommendations", src)
    model, calibrator, _ = load_send_model(spark, src)
    matrix = write_parquet(st.score_matrix(retail.send_features_lazy(spark, src), model, calibrator), f"{out}/matrix")
    return write_parquet(st.top_slots(matrix), f"{out}/top_slots", ["customer_id", "rank"])


def _test_sends(spark: SparkSession, src: str) -> DataFrame:
    return load_send_model(spark, src)[2]


def send_policy_comparison(spark: SparkSession, src: str) -> DataFrame:
    _, _, test = load_send_model(spark, src)
    split = spark.read.parquet(f"{_model_dir(spark, src)}/split")
    seg = _segments(spark, src)
    best = st.best_slot(split.where(F.col("part") == "train").join(seg, "customer_id"), ["segment"]) \
        .select("segment", F.col("send_dow").alias("_bd"), F.col("send_hour").alias("_bh"))
    t = test.select("campaign_id", "customer_id", "send_dow", "send_hour", "opened", "p_open")
    fixed = t.where((F.col("send_dow") == 1) & (F.col("send_hour") == 10)).select(F.lit("fixed").alias("policy"), "opened")
    seg_best = t.join(seg, "customer_id").join(best, "segment").where(
        (F.col("send_dow") == F.col("_bd")) & (F.col("send_hour") == F.col("_bh"))).select(
        F.lit("segment_best").alias("policy"), "opened")
    personal = _top_send_per_customer(t).select(F.lit("personalised").alias("policy"), "opened")
    allp = fixed.unionByName(seg_best).unionByName(personal)
    agg = allp.groupBy("policy").agg(F.count(F.lit(1)).alias("n_sends"), F.avg("opened").alias("open_rate"))
    names = spark.createDataFrame([("fixed",), ("segment_best",), ("personalised",)], "policy string")
    agg = names.join(agg, "policy", "left")
    base = agg.where(F.col("policy") == "fixed").select(F.col("open_rate").alias("_f"))
    return agg.join(F.broadcast(base), how="inner").select(
        "policy", F.coalesce("n_sends", F.lit(0)).cast("long").alias("n_sends"), "open_rate",
        (F.col("open_rate") - F.col("_f")).alias("uplift"))


def _top_send_per_customer(t: DataFrame) -> DataFrame:
    """Each customer's held-out send with the highest p_open; ties by campaign_id."""
    pick = t.groupBy("customer_id").agg(F.min_by(F.struct("campaign_id", "opened"),
                                                 F.struct(-F.col("p_open"), F.col("campaign_id"))).alias("b"))
    return pick.select("customer_id", "b.campaign_id", "b.opened")


def slot_hit_rate(spark: SparkSession, src: str) -> DataFrame:
    test = _test_sends(spark, src)
    recs = send_slot_recommendations(spark, src).select("customer_id", "send_dow", "send_hour")
    qual = test.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 3)
    best = st.best_slot(test.join(qual, "customer_id", "left_semi"), ["customer_id"])
    hits = best.join(recs.withColumn("_hit", F.lit(1)), ["customer_id", "send_dow", "send_hour"], "left") \
        .select("customer_id", F.coalesce("_hit", F.lit(0)).alias("hit"))
    seg = hits.join(_segments(spark, src), "customer_id", "left").withColumn(
        "segment", F.coalesce("segment", F.lit("Unsegmented")))
    agg = seg.rollup("segment").agg(F.count(F.lit(1)).alias("n_customers"), F.sum("hit").alias("hits"))
    return agg.select(F.coalesce("segment", F.lit("All")).alias("segment"), F.col("n_customers").cast("long"),
                      F.col("hits").cast("long"), (F.col("hits") / F.col("n_customers")).alias("hit_rate"))


def precision_recall_at_k(spark: SparkSession, src: str, k: int = 3) -> DataFrame:
    test = _test_sends(spark, src).select("customer_id", "campaign_id", "opened", "p_open")
    ranked = rank_within(test, [F.col("p_open").desc(), F.col("campaign_id").asc()], ["customer_id"], "_r")
    per = ranked.groupBy("customer_id").agg(
        F.sum(F.when(F.col("_r") <= k, F.col("opened")).otherwise(0)).alias("_hit"),
        F.count_if(F.col("_r") <= k).alias("_kept"), F.sum("opened").alias("_opens"))
    return per.agg(
        F.avg(F.col("_hit") / F.col("_kept")).alias("mean_precision"),
        F.avg(F.when(F.col("_opens") > 0, F.col("_hit") / F.col("_opens"))).alias("mean_recall"),
        F.count(F.lit(1)).alias("n_precision"), F.count_if(F.col("_opens") > 0).alias("n_recall")).select(
        F.lit(k).cast("int").alias("k"), "mean_precision", "mean_recall", F.col("n_precision").cast("long"),
        F.col("n_recall").cast("long"))


def send_sensitivity_grid(spark: SparkSession, src: str) -> DataFrame:
    feats = retail.send_features_lazy(spark, src).where(F.col("frequency") >= 5)
    ints = {"modal_purchase_hour", "modal_purchase_dow", "recency_days", "frequency", "tenure_days",
            "unique_products"}
    meds = quantile_row(feats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("f"), F.col(c).cast("double").alias("v")) for c in SEND_FEATURES])).alias("x"))
        .select("x.*"), "v", {"m": 0.5}, ["f"])
    cols = []
    for c in SEND_FEATURES:
        v = F.max(F.when(F.col("f") == c, F.col("m")))
        if c == "country_uk":
            v = F.lit(1)
        elif c == "cancellation_rate":
            v = F.lit(0.0)
        cols.append((v.cast("long" if c in ("frequency", "unique_products") else "int") if c in ints | {"country_uk"}
                     else v.cast("double")).alias(c))
    base = meds.agg(*cols)
    rec = spark.createDataFrame([(r,) for r in (10, 30, 60, 120, 240)], "recency_days int")
    ent = spark.createDataFrame([(e,) for e in (0.1, 0.3, 0.5, 0.7, 0.9)], "purchase_hour_entropy double")
    profiles = base.drop("recency_days", "purchase_hour_entropy").join(F.broadcast(rec), how="inner") \
        .join(F.broadcast(ent), how="inner").withColumn("customer_id", F.lit(0).cast("long"))
    scored = _score_grid(spark, src, profiles)
    return scored.groupBy("recency_days", "purchase_hour_entropy").agg(
        F.max("p_open").alias("best_prob"), F.avg("p_open").alias("mean_prob")).select(
        F.col("recency_days").cast("int"), F.col("purchase_hour_entropy").alias("entropy"), "best_prob", "mean_prob")



def customer_response_rate(spark: SparkSession, src: str) -> DataFrame:
    """Per customer in the send log: sends, opens and open rate (one row per campaign id)."""
    agg = sends(spark, src).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_sends"),
                                                       F.sum("opened").cast("long").alias("n_opened"))
    return agg.select("customer_id", F.col("n_sends").cast("long"), "n_opened",
                      (F.col("n_opened") / F.col("n_sends")).alias("open_rate"))


def send_calibration(spark: SparkSession, src: str) -> DataFrame:
    """Predicted against observed open rates of the held-out sends in ten quantile bins."""
    return ev.quantile_reliability(load_send_model(spark, src)[2], "p_open", "opened")
