"""Monotone maps from model scores to probabilities, fitted on held-out rows.

Two methods, both saved as a ``PipelineModel``:

* ``isotonic`` - pooled adjacent violators (MLlib's IsotonicRegression),
  clipped outside the fitted range; flexible, needs many rows.
* ``platt`` - a logistic regression on the logit of the score; two
  parameters, so it stays stable on small calibration slices.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = 1e-6


def fit_calibration(scored: DataFrame, raw: str, label: str, method: str = "platt") -> PipelineModel:
    """Fit a monotone calibration map of ``raw`` to ``label`` (0/1)."""
    data = scored.select(F.col(raw).cast("double").alias("_raw"), F.col(label).cast("double").alias("_label"))
    if method == "isotonic":
        stages = [IsotonicRegression(featuresCol="_raw", labelCol="_label", predictionCol="_cal")]
    elif method == "platt":
        logit = (f"SELECT *, ln(least(greatest(_raw, {_EPS}), {1 - _EPS}) / "
                 f"(1 - least(greatest(_raw, {_EPS}), {1 - _EPS}))) AS _z FROM __THIS__")
        stages = [SQLTransformer(statement=logit), VectorAssembler(inputCols=["_z"], outputCol="_zv"),
                  LogisticRegression(featuresCol="_zv", labelCol="_label", regParam=0.0, maxIter=100,
                                     probabilityCol="_cal_prob", rawPredictionCol="_cal_raw",
                                     predictionCol="_cal_pred")]
    else:
        raise ValueError(f"unknown calibration method {method!r}")
    return Pipeline(stages=stages).fit(data)


def apply_calibration(model: PipelineModel, scored: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out`` = calibrated probability in [0, 1] for the ``raw`` score."""
    out_df = model.transform(scored.withColumn("_raw", F.col(raw).cast("double")))
    if "_cal_prob" in out_df.columns:
        out_df = out_df.withColumn("_cal", vector_to_array(F.col("_cal_prob"))[1])
    out_df = out_df.withColumn(out, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("_cal"))))
    drop = [c for c in ("_raw", "_z", "_zv", "_cal_prob", "_cal_raw", "_cal_pred", "_cal") if c in out_df.columns]
    return out_df.drop(*drop)
