"""Approximate jobs checked against their stated error bounds, and the
rejection model against held-out moderated reviews."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quarry.plans import approx, classify, reports, sensor
from quarry.plans import collections as coll
from quarry.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _indoor_temps(spark, folder):
    rows = sensor.indoor(read_table(spark, folder, "sensor_readings")).where("temp IS NOT NULL")
    return np.sort(np.array([r.temp for r in rows.select("temp").collect()]))


def test_approx_percentiles_within_rank_error(spark, folder):
    temps = _indoor_temps(spark, folder)
    n = len(temps)
    row = approx.approx_sensor_percentiles(spark, folder).first()
    assert row.n == n
    for q, v in ((0.05, row.p05), (0.95, row.p95)):
        ranks = np.nonzero(temps == v)[0] + 1
        assert len(ranks) > 0
        assert np.min(np.abs(ranks / n - q)) <= 0.01


def test_approx_clean_keeps_sure_rows(spark, folder):
    temps = _indoor_temps(spark, folder)
    l1, l2, h1, h2 = np.percentile(temps, [4, 6, 94, 96])
    kept = [r.temp for r in approx.approx_clean_sensor_readings(spark, folder).select("temp").collect()]
    kept = np.array(kept)
    assert np.sum((temps >= l2) & (temps <= h1)) <= np.sum((kept >= l2) & (kept <= h1))
    assert np.sum((kept < l1) | (kept > h2)) == 0


def test_approx_daily_active_users_within_5_percent(spark, folder):
    sessions = coll.sessions(read_table(spark, folder, "session_docs"))
    exact = {r.d: (r.u, r.n) for r in sessions.groupBy(F.col("start_date").alias("d")).agg(
        F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    got = approx.approx_daily_active_users(spark, folder).collect()
    assert {r.activity_date for r in got} == set(exact)
    for r in got:
        u, n = exact[r.activity_date]
        assert abs(r.users_estimate - u) <= 0.05 * u and r.sessions == n


def test_heavy_products_cover_all_heavy_ones(spark, folder):
    routes = coll.routes(read_table(spark, folder, "route_docs"))
    users = routes.count()
    exact = {r.product: r.users for r in reports.product_popularity(routes).collect()}
    got = {r.product: r.users_estimate for r in approx.approx_heavy_recommended_products(spark, folder).collect()}
    assert {p for p, u in exact.items() if u >= 0.02 * users} <= set(got)
    assert all(exact[p] >= 0.01 * users for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.002 * users for p in got)


def test_rejection_model_beats_chance_on_held_out_reviews(spark, sf001):
    reviews = coll.reviews(read_table(spark, sf001, "review_docs"),
                           extra=["review_text", "rating", "moderation_status", "flags"])
    decided = classify.review_features(reviews).where(F.col("moderation_status").isin(*classify.DECIDED))
    held_out = F.pmod(F.xxhash64("review_id"), F.lit(4)) == 0
    model = classify.fit(decided.where(~held_out))
    scored = model.transform(decided.where(held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6


def test_every_pending_review_is_scored(spark, sf001):
    out = classify.review_rejection_classifier(spark, sf001)
    docs = read_table(spark, sf001, "review_docs")
    latest = docs.groupBy("review_id").agg(F.max_by("moderation_status", "doc_seq").alias("now"))
    complete = docs.where("user_id is not null and product_id is not null and submitted_at is not null")
    pending = latest.where("now = 'pending'").join(complete, "review_id", "left_semi")
    assert {r[0] for r in out.select("review_id").collect()} == {r[0] for r in pending.select("review_id").collect()}
    assert out.where((F.col("rejection_probability") < 0) | (F.col("rejection_probability") > 1)).count() == 0
