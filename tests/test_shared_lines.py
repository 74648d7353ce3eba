"""Jobs that read the cleaned lines several times clean them once."""

from ledgerlight.plans import retail


def test_customer_features_share_one_shuffle_of_the_lines(spark, sf001):
    features = retail.send_features_lazy(spark, sf001)
    assert features.collect()
    plan = features._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1


def test_labels_and_features_read_the_same_kept_lines(spark, sf001):
    for table in (retail.labels_lazy(spark, sf001), retail.clv_behaviour_features(spark, sf001)):
        assert "InMemoryRelation" in table._jdf.queryExecution().withCachedData().toString()
