"""Spark jobs against independent DuckDB statements over the same parquet files."""

import importlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from ledgerlight.plans import sql_reference

CASES = [
    ("retail_reference", "ledgerlight.plans.retail", ["clv_clean_lines", "engagement_clean_lines",
                                                      "send_time_customer_features", "rfm_segments",
                                                      "cleaning_waterfall", "customer_cancellation_rate",
                                                      "top_countries", "cancellations_by_year",
                                                      "retail_duplicate_profile", "clv_labels", "clv_rfm_features",
                                                      "clv_behaviour_features", "rfm_scores", "cohort_retention",
                                                      "reactivation_gaps", "purchase_patterns",
                                                      "monthly_revenue_rollup", "acquisition_cohorts",
                                                      "spend_percentile_rank", "value_concentration",
                                                      "clv_label_summary", "value_box_stats", "retail_null_profile",
                                                      "retail_quality_report", "value_histogram",
                                                      "send_feature_medians"]),
    ("churn_reference", "ledgerlight.plans.churn", ["churn_threshold_metrics", "churn_model_comparison",
                                                    "churn_reliability", "churn_gain_curve", "churn_top_fraction_lift",
                                                    "churn_cost_threshold", "churn_rate_deciles", "churn_ks_separation",
                                                    "churn_score_psi", "churn_clean_snapshot",
                                                    "charge_density_by_class", "churn_rate_by_segment",
                                                    "churn_two_way_grid", "subscriber_describe", "score_group_disparity",
                                                    "representative_subscribers", "churn_contact_economics",
                                                    "churn_roc_points", "revenue_at_risk", "churn_drift_alerts",
                                                    "churn_slice_metrics", "churn_error_cohorts",
                                                    "subscriber_id_validation", "churn_feature_correlations"]),
    ("sendtime_reference", "ledgerlight.plans.sendtime", ["campaign_contract_checks", "engagement_funnel",
                                                          "best_observed_slot", "send_target_lookup",
                                                          "slot_stability"]),
    ("media_reference", "ledgerlight.plans.media", ["media_channels_long", "media_spend_trendline",
                                                    "media_parameter_hdi", "media_trend_fourier",
                                                    "media_seasonal_profile", "media_split_comparison",
                                                    "media_draw_diagnostics", "media_decay_profile",
                                                    "media_plan_rebalance"]),
    ("offers_reference", "ledgerlight.plans.offers", ["clickstream_sessions", "item_property_snapshot",
                                                      "category_depth", "bestseller_fallback",
                                                      "offer_baseline_metrics", "catalog_quadrants",
                                                      "category_event_counts", "offer_user_features",
                                                      "offer_item_features"]),
]


def _compare(got: pd.DataFrame, exp: pd.DataFrame) -> None:
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp)
    cols = list(got.columns)
    keys = [c for c in cols if not got[c].map(lambda v: hasattr(v, "__len__") and not isinstance(v, str)).any()]
    g = got.sort_values(keys).reset_index(drop=True)
    e = exp[cols].sort_values(keys).reset_index(drop=True)
    for c in cols:
        if g[c].map(lambda v: hasattr(v, "__len__") and not isinstance(v, str)).any():
            assert all(np.allclose(np.asarray(a, float), np.asarray(b, float), rtol=1e-9) for a, b in zip(g[c], e[c])), c
        elif pd.api.types.is_numeric_dtype(g[c]) and pd.api.types.is_numeric_dtype(e[c]):
            assert np.allclose(g[c].astype(float), e[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert (g[c].map(_norm) == e[c].map(_norm)).all(), c


def _norm(v) -> str:
    """Comparable text for lists, dates and scalars from either engine."""
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([int(x) if isinstance(x, (int, np.integer)) else x for x in v])
    if isinstance(v, (pd.Timestamp, np.datetime64)) or type(v).__name__ == "date":
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    return str(v)


@pytest.mark.parametrize("group,module,name", [(g, m, n) for g, m, names in CASES for n in names])
def test_matches_reference_sql(spark, sf001, group, module, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    expected = con.execute(sql_reference.statement(group, name, sf001)).df()
    got = getattr(importlib.import_module(module), name)(spark, sf001).toPandas()
    _compare(got, expected)
