"""Sums of series that converge slowly for some inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlight.operators.evaluation import ks_separation


def test_ks_p_value_of_near_and_distant_classes(spark):
    def p_value(rows, shifted):
        both = spark.range(rows).select(F.lit("m").alias("model"), F.explode(F.array(F.lit(0), F.lit(1))).alias("label"), "id")
        moved = (F.col("label") == 1) & (F.col("id") < shifted)
        found = ks_separation(both.withColumn("score", F.when(moved, -1.0).otherwise(F.col("id").cast("double"))), ["model"]).first()
        return found["ks"], found["p_value"]

    assert p_value(20_000, 2)[1] == pytest.approx(1.0)
    for shifted in (100, 200):
        ks, p = p_value(1_000, shifted)
        size = math.sqrt(500) * ks
        assert p == pytest.approx(2 * sum((-1) ** (j - 1) * math.exp(-2 * (j * size) ** 2) for j in range(1, 200)), rel=1e-6)
    assert p_value(1_000, 30)[1] == pytest.approx(
        2 * sum((-1) ** (j - 1) * math.exp(-2 * (j * math.sqrt(500) * 0.03) ** 2) for j in range(1, 200)), rel=1e-6)
