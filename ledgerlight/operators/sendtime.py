"""Send-time building blocks: send cleaning, slot features, the time split
and the open-probability model (boosted trees + isotonic calibration).

The customer x slot grid is produced by exploding each customer row into
its 168 weekly slots.  It is scored and gathered again into one row per
customer where it was made, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.operators.calibration import apply_calibration, fit_calibration
from ledgerlight.operators.features import SEND_FEATURES

# Typical e-mail open rate by hour of day, hours 0..23 (an industry prior).
HOURLY_OPEN_PRIOR = [0.17, 0.15, 0.13, 0.12, 0.12, 0.14, 0.19, 0.24, 0.28, 0.32, 0.34, 0.33,
                     0.31, 0.29, 0.28, 0.27, 0.26, 0.25, 0.28, 0.27, 0.26, 0.24, 0.22, 0.19]

# English weekday names, Monday = 0.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

SLOT_FEATURES = ["is_weekend", "is_business_hours", "hour_delta_from_modal", "dow_match",
                 "industry_open_rate_by_hour", "hour_x_entropy", "recency_x_frequency"]
SLOTS = 7 * 24
MODEL_FEATURES = ["send_hour", "send_dow", *SEND_FEATURES, *SLOT_FEATURES]


def unique_sends(sends: DataFrame) -> DataFrame:
    """One row per campaign_id (repeats are identical copies)."""
    return sends.dropDuplicates(["campaign_id"])


def slot_features(df: DataFrame, hour: str = "send_hour", dow: str = "send_dow") -> DataFrame:
    """Add the seven slot features to rows carrying customer features and a slot."""
    h, d = F.col(hour), F.col(dow)
    diff = F.abs(h - F.col("modal_purchase_hour"))
    prior = F.array(*[F.lit(v) for v in HOURLY_OPEN_PRIOR])
    return df.withColumns({
        "is_weekend": (d >= 5).cast("int"),
        "is_business_hours": ((h >= 9) & (h <= 17)).cast("int"),
        "hour_delta_from_modal": F.least(diff, 24 - diff).cast("int"),
        "dow_match": (d == F.col("modal_purchase_dow")).cast("int"),
        "industry_open_rate_by_hour": F.element_at(prior, h + 1),
        "hour_x_entropy": h * F.col("purchase_hour_entropy"),
        "recency_x_frequency": (F.col("recency_days") * F.col("frequency")).cast("double"),
    })


def slot_grid(customers: DataFrame) -> DataFrame:
    """Each customer row exploded into its 168 weekly slots (dow 0..6 x hour 0..23)."""
    slots = F.explode(F.sequence(F.lit(0), F.lit(167))).alias("_slot")
    grid = customers.select("*", slots)
    grid = grid.withColumns({"send_dow": (F.col("_slot") / 24).cast("int"),
                             "send_hour": (F.col("_slot") % 24).cast("int")}).drop("_slot")
    return slot_features(grid)


def time_split(events: DataFrame, ts: str = "send_datetime") -> DataFrame:
    """Tag rows train / validation / test by time; later rows are dropped.

    train: before start + 18 months; tail: up to start + 24 months,
    split at the midpoint between its earliest and latest send.
    """
    start = events.agg(F.min(ts).alias("_start"))
    bounds = start.select("_start", F.timestamp_add("MONTH", F.lit(18), F.col("_start")).alias("_t18"),
                          F.timestamp_add("MONTH", F.lit(24), F.col("_start")).alias("_t24"))
    tagged = events.join(F.broadcast(bounds), how="inner")
    tail = tagged.where((F.col(ts) >= F.col("_t18")) & (F.col(ts) < F.col("_t24")))
    mid = tail.agg(F.min(ts).alias("_a"), F.max(ts).alias("_b")).select(
        "_a", (F.timestamp_diff("MICROSECOND", F.col("_a"), F.col("_b")) / 2).alias("_half"))
    tagged = tagged.join(F.broadcast(mid), how="inner")
    offset = F.timestamp_diff("MICROSECOND", F.col("_a"), F.col(ts))
    part = (F.when(F.col(ts) < F.col("_t18"), "train")
            .when((F.col(ts) < F.col("_t24")) & (offset <= F.col("_half")), "validation")
            .when(F.col(ts) < F.col("_t24"), "test"))
    return tagged.withColumn("part", part).where(F.col("part").isNotNull()).drop(
        "_start", "_t18", "_t24", "_a", "_half")


def assembler(features: list[str] = MODEL_FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def fit_open_model(train: DataFrame, positive_weight: float = 1.0, trees: int = 40, depth: int = 3,
                   min_rows: int = 50, seed: int = 42) -> PipelineModel:
    """Boosted trees on customer and slot features.

    Opens depend mostly on the hour, so shallow trees with large leaves
    generalise better than deep ones; positives can be up-weighted, since
    the isotonic calibrator restores probabilities afterwards.
    """
    weighted = train.withColumn("_w", F.when(F.col("opened") == 1, F.lit(positive_weight)).otherwise(1.0)) \
        .withColumn("label", F.col("opened").cast("double"))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="_w", maxIter=trees, maxDepth=depth,
                        stepSize=0.1, minInstancesPerNode=min_rows, subsamplingRate=0.8,
                        featureSubsetStrategy="0.8", seed=seed)
    return Pipeline(stages=[assembler(), gbt]).fit(weighted)


def fit_logistic(train: DataFrame, features: list[str]) -> PipelineModel:
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=100)
    data = train.withColumn("label", F.col("opened").cast("double"))
    return Pipeline(stages=[assembler(features), lr]).fit(data)


def raw_probability(model: PipelineModel, df: DataFrame, out: str = "raw_p") -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop("features", "rawPrediction",
                                                                                  "probability", "prediction")


def fit_calibrator(scored_validation: DataFrame, label: str = "opened", raw: str = "raw_p",
                   method: str = "platt") -> PipelineModel:
    return fit_calibration(scored_validation, raw, label, method)


def calibrate(calibrator: PipelineModel, scored: DataFrame, raw: str = "raw_p", out: str = "p_open") -> DataFrame:
    return apply_calibration(calibrator, scored, raw, out)


def best_slot(rows: DataFrame, keys: list[str], flag: str = "opened") -> DataFrame:
    """Slot with the highest mean of ``flag`` per key; ties to the smaller hour, then weekday."""
    per = rows.groupBy(*keys, "send_dow", "send_hour").agg(F.count(F.lit(1)).alias("n_sends"),
                                                           F.avg(flag).alias("open_rate"))
    pick = per.groupBy(*keys).agg(F.max_by(F.struct("send_dow", "send_hour", "n_sends", "open_rate"),
                                           F.struct(F.col("open_rate"), -F.col("send_hour"), -F.col("send_dow")))
                                  .alias("b"))
    return pick.select(*keys, "b.send_dow", "b.send_hour", "b.n_sends", "b.open_rate")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per customer from the 168 rows that follow one another."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        n = table.num_rows // SLOTS
        waiting = table.slice(n * SLOTS).combine_chunks().to_batches()
        waiting = waiting[0] if waiting else None
        if n:
            whole = table.slice(0, n * SLOTS)
            hours = pa.ListArray.from_arrays(pa.array(range(0, n * SLOTS + 1, 24), pa.int32()),
                                             whole["p_open"].combine_chunks())
            days = pa.ListArray.from_arrays(pa.array(range(0, n * 7 + 1, 7), pa.int32()), hours)
            ids = whole["customer_id"].take(pa.array(range(0, n * SLOTS, SLOTS))).combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, days], ["customer_id", "matrix"])


def score_matrix(customers: DataFrame, model: PipelineModel, calibrator: PipelineModel) -> DataFrame:
    """Open probability of all 168 slots in one row per customer, by id: a matrix of 7 days by 24 hours.

    Customers are put in order before their slots are made.  The slots of one customer
    then stay together and are gathered as they come, with no shuffle or sort of them.
    """
    parts = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = slot_grid(customers.repartitionByRange(parts, "customer_id").sortWithinPartitions("customer_id"))
    scored = calibrate(calibrator, raw_probability(model, grid)).select("customer_id", F.col("p_open").cast("double"))
    schema = T.StructType([scored.schema["customer_id"], T.StructField("matrix", T.ArrayType(T.ArrayType(T.DoubleType())))])
    return scored.mapInArrow(_gathered, schema)


def top_slots(matrix: DataFrame, k: int = 3) -> DataFrame:
    """Top-k slots of each customer's matrix by p_open; ties to the smaller weekday, then hour."""
    slots = F.flatten(F.transform("matrix", lambda hours, day: F.transform(hours, lambda p, hour: F.struct(
        (-p).alias("worst"), day.alias("send_dow"), hour.alias("send_hour"), p.alias("p_open")))))
    best = matrix.select("customer_id", F.posexplode(F.slice(F.array_sort(slots), 1, k)).alias("place", "slot"))
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return best.select("customer_id", (F.col("place") + 1).cast("int").alias("rank"), "slot.send_dow", "slot.send_hour",
                       F.element_at(names, F.col("slot.send_dow") + 1).alias("day_name"), "slot.p_open",
                       F.bround(100 * F.col("slot.p_open"), 0).cast("int").alias("score_pct"))
