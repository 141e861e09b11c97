"""Learned recommendations: never a reviewed product, and better than popularity on held-out ratings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import recommend
from quarry.plans.ingest import ROUTES, SYNC_RUN_TS, ingest, raw_table
from quarry.sources.schemas import ROUTE_DOCS
from quarry.sources.tables import read_table

REVIEWS = "user_id string, object_id string, rating int"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_no_reviewed_product_is_recommended(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = {r["user_id"]: r["recommended_routes"] for r in recommend.route_recommendations_refresh(spark, path).collect()}
    reviewed = {(r["user_id"], r["object_id"]): r["rating"]
                for r in recommend.latest_reviews(read_table(spark, path, "review_docs")).collect()}
    assert not [(u, p) for u, ps in rows.items() for p in ps if (u, p) in reviewed]
    assert all(len(set(ps)) == len(ps) <= recommend.TOP for ps in rows.values())
    products = {p for (_, p), rating in reviewed.items() if rating is not None}
    for user in {u for (u, _), rating in reviewed.items() if rating is not None}:
        open_ = sum((user, p) not in reviewed for p in products)
        assert len(rows[user]) == min(open_, recommend.TOP)


def test_learned_ratings_beat_popularity(spark):
    """Made-up users of two tastes: each likes one half of the products."""
    rng = random.Random(3)
    rows = [(f"u{u}", f"p{p}", (5 if (u + p) % 2 else 2) - rng.randrange(2)) for u in range(60) for p in range(30)
            if rng.random() < 0.6]
    held = spark.createDataFrame(rows[::5], REVIEWS)
    known = spark.createDataFrame([r for k, r in enumerate(rows) if k % 5], REVIEWS)
    popular = known.groupBy("object_id").agg(F.avg("rating").alias("popular"))
    scored = recommend.expected_ratings(recommend.learn(known), held).join(popular, "object_id")
    learned, by_popularity = scored.agg(*[F.sqrt(F.avg(F.pow(F.col(c) - F.col("rating"), 2)))
                                          for c in ("expected", "popular")]).first()
    assert learned < 0.8 < 1.3 < by_popularity


def test_users_without_ratings_keep_their_list(spark, tmp_path):
    day = SYNC_RUN_TS
    docs = spark.createDataFrame([("a", ["x", "y", "x", None], "2026-01-01", 0, day), ("b", None, "2026-01-01", 1, day)],
                                 ROUTE_DOCS)
    for reviews, expected in (([("a", "x", None)], {"a": ["y"], "b": []}),
                              ([("c", "x", 5), ("c", "z", 1), ("d", "x", 4)], {"a": ["y"], "b": [], "c": [], "d": ["z"]})):
        ingest(spark, docs if len(expected) == 2 else docs.limit(0), ROUTES, str(tmp_path), day, buckets=4)
        recommend.refresh_recommendations(spark, spark.createDataFrame(reviews, REVIEWS), str(tmp_path), day, buckets=4)
        assert {r["user_id"]: r["recommended_routes"] for r in raw_table(spark, ROUTES).collect()} == expected
