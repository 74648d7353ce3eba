"""Jobs that summarise other jobs' tables, recomputed in pandas from the same inputs."""

import numpy as np
import pandas as pd
import pytest

from ledgerlight.plans import checks, churn, media, retail, sendtime
from ledgerlight.sources.tables import read_table


def test_value_tiers(spark, sf001):
    found = retail.clv_value_tiers(spark, sf001).toPandas()
    labels = retail.labels_lazy(spark, sf001).toPandas()
    cuts = np.percentile(labels.clv_12m, [90, 75, 40, 10])
    assert np.allclose(found[["p90", "p75", "p40", "p10"]], cuts) and len(found) == len(labels)
    names = np.array(["Champions", "High Value", "Growing", "Occasional", "Dormant"])
    assert (found.tier == names[(found.clv_12m.to_numpy()[:, None] < cuts).sum(axis=1)]).all()


def test_segment_summary(spark, sf001):
    rows = retail.rfm_segments(spark, sf001).toPandas()
    found = retail.rfm_segment_summary(spark, sf001).toPandas().set_index("segment")
    assert sorted(found.index) == ["At Risk", "Champions", "Hibernating", "Loyal", "Other"]
    for segment, row in found.iterrows():
        own = rows[rows.segment == segment].monetary_total
        assert row.n_customers == len(own) and row.revenue == pytest.approx(own.sum())
        assert row.customer_share == pytest.approx(len(own) / len(rows))
        assert row.revenue_share == pytest.approx(own.sum() / rows.monetary_total.sum())
        assert row.avg_revenue == pytest.approx(own.mean() if len(own) else 0.0)


def test_segment_opportunity(spark, sf001):
    funnel = sendtime.engagement_funnel(spark, sf001).toPandas().set_index("segment").open_rate
    sizes = retail.rfm_segments(spark, sf001).toPandas().groupby("segment").size()
    expected = sorted((-sizes[s] * (1 - r), s, sizes[s], r) for s, r in funnel.items() if s in sizes.index)
    found = sendtime.segment_opportunity(spark, sf001).orderBy("rank").collect()
    assert [(r["rank"], r.segment, r.n_customers) for r in found] == [(k, s, n) for k, (_, s, n, _) in enumerate(expected, 1)]
    assert np.allclose([r.priority for r in found], [-p for p, *_ in expected])


def test_response_rates(spark, sf001):
    sends = read_table(spark, sf001, "campaign_sends").toPandas().drop_duplicates("campaign_id")
    expected = sends.groupby("customer_id").opened.agg(["size", "sum", "mean"])
    found = sendtime.customer_response_rate(spark, sf001).toPandas().set_index("customer_id").loc[expected.index]
    assert np.allclose(found[["n_sends", "n_opened", "open_rate"]], expected)


def test_correlations_with_churn(spark, sf001):
    rows = churn.feature_frame(spark, sf001).toPandas().drop(columns="customer_id").astype(float)
    expected = rows.drop(columns="churn").corrwith(rows.churn)
    found = churn.churn_target_correlations(spark, sf001).toPandas().set_index("feature")
    assert np.allclose(found.r[expected.index].astype(float), expected, equal_nan=True)
    order = sorted(found.index, key=lambda f: (pd.isna(found.r[f]), -abs(found.r[f]) if not pd.isna(found.r[f]) else 0, f))
    assert found.abs_rank[order].tolist() == list(range(1, len(found) + 1))


def test_contribution_shares(spark, sf001):
    parts = media.media_decomposition(spark, sf001).toPandas()
    revenue = parts.groupby("market").contribution.sum()
    totals = parts.groupby(["market", "component"]).contribution.sum()
    for row in media.media_contribution_shares(spark, sf001).toPandas().itertuples():
        channels = totals[row.market].drop("base")
        assert row.total == pytest.approx(totals[row.market, row.component])
        assert row.share == pytest.approx(row.total / revenue[row.market])
        assert row.media_share == pytest.approx(channels.sum() / revenue[row.market])
        assert row.is_top == (row.component == channels.idxmax())


def test_adstock_and_return_on_spend(spark, sf001):
    draws = read_table(spark, sf001, "media_draws").where("channel is not null").toPandas()
    means = draws.groupby(["market", "channel", "param"]).value.mean()
    found = media.media_adstock_saturation(spark, sf001).toPandas().sort_values("date_week")
    for (market, channel), rows in found.groupby(["market", "channel"]):
        alpha, lam = means[market, channel, "alpha"], means[market, channel, "lam"]
        weights = alpha ** np.arange(8)
        carried = np.convolve(rows.x, weights / weights.sum())[:len(rows)]
        assert np.allclose(rows.adstock, carried) and np.allclose(rows.saturated, carried / (carried + lam))
    parts = media.media_decomposition(spark, sf001).toPandas().groupby(["market", "component"]).contribution.sum()
    for row in media.media_roas(spark, sf001).toPandas().itertuples():
        assert row.contribution_mean == pytest.approx(parts[row.market, row.channel])
        assert row.roas_mean == pytest.approx(row.contribution_mean / row.total_spend if row.total_spend > 0 else 0.0)
        assert row.roas_low <= row.roas_high


def test_checks_between_tables(spark, sf001):
    found = {r["rule"]: r for r in checks.cross_table_checks(spark, sf001).collect()}
    tables = {name: read_table(spark, sf001, name).toPandas() for name in ("campaign_sends", "retail_lines", "category_tree", "churn_scores",
                                                                        "telco_subscribers", "item_props")}
    tree, props = tables["category_tree"], tables["item_props"]
    known = set(tables["telco_subscribers"].customerID.str.strip().str.upper())
    expected = {
        "send_customer": (~tables["campaign_sends"].customer_id.isin(tables["retail_lines"].customer_id)).sum(),
        "parent_category": (~tree.parentid.dropna().isin(tree.categoryid)).sum(),
        "score_subscriber": (~tables["churn_scores"].customer_id.str.strip().str.upper().isin(known)).sum(),
        "item_category": (~pd.to_numeric(props[props.property == "categoryid"].value, "coerce").isin(tree.categoryid)).sum()}
    for rule, violations in expected.items():
        assert (found[rule].violations, found[rule].passed) == (violations, violations == 0)
    assert found["open_rate"].value == pytest.approx(tables["campaign_sends"].opened.mean())
    assert found["labelled_customers"].value == retail.labels_lazy(spark, sf001).count()
    assert found["window_overlap"].violations == found["training_customer"].violations == 0
