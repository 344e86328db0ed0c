"""Models checked by held-out accuracy and by their guarantees on the output."""

from __future__ import annotations

import os

import numpy as np
import pytest
from larder.plans import analysis
from larder.plans.model import Warehouse


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Area under the ROC curve from ranks (ties share their mean rank)."""
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = scores[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_reorder_model_beats_chance_on_held_out_customers(spark, folder):
    pdf = analysis.reorder_prediction(spark, folder).toPandas()
    assert len(pdf) > 0
    labels = pdf["reordered"].to_numpy().astype(int)
    assert 0 < labels.sum() < len(labels)
    assert auc(pdf["probability"].to_numpy(), labels) > 0.7


def test_clusters_cover_every_customer_once(spark, folder):
    pdf = analysis.customer_behaviour_clusters(spark, folder, k=4).toPandas()
    users = Warehouse(spark, folder).dim_users.count()
    assert len(pdf) == users and pdf["user_id"].is_unique
    assert set(pdf["cluster"]) <= {0, 1, 2, 3} and pdf["cluster"].nunique() > 1


def test_recommendations_are_unbought_and_k_per_customer(spark, folder):
    wh = Warehouse(spark, folder)
    recs = analysis.product_recommendations(spark, folder, k=5)
    bought = wh.fact_order_items.select("user_id", "product_id").distinct()
    assert recs.join(bought, ["user_id", "product_id"]).count() == 0
    per_user = recs.groupBy("user_id").count().toPandas()
    assert (per_user["count"] == 5).all()
    assert per_user["user_id"].nunique() == wh.fact_order_items.select("user_id").distinct().count()


def test_recommendation_hit_rate_counts_every_scored_customer(spark, folder):
    row = analysis.product_recommendation_hit_rate(spark, folder, k=10).first()
    assert row["customers_scored"] > 0
    assert 0 <= row["customers_with_hit"] <= row["customers_scored"]
    assert row["hit_rate"] == pytest.approx(row["customers_with_hit"] / row["customers_scored"])
    assert 0 <= row["mean_hits"] <= 10


def test_scoring_does_not_gather_the_candidates_again(spark, folder):
    plan = analysis.reorder_prediction(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "reorder_candidates" in plan


def test_only_counts_by_threshold_are_shuffled_for_the_metrics(spark, folder):
    plan = analysis.reorder_prediction_metrics(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(threshold" in plan


def test_the_hit_rate_does_not_recommend_twice(spark, folder):
    plan = analysis.product_recommendation_hit_rate(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "CoGroups" not in plan and "MapPartitions" not in plan
