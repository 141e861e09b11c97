"""Recommendations learned from review ratings.

Alternating least squares finds a short vector for every user and every product, so that their
product comes near the ratings given; it predicts ratings for products that a user has not
reviewed.  The best of those replace the user's list in the raw recommendations table.  Users
without a rating keep their present list, less the products that they have reviewed since.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import instant
from quarry.operators.dedupe import last_per_key
from quarry.operators.rank import row_number_global, top_k_per_group
from quarry.plans.ingest import ROUTES, SYNC_RUN_TS, ensure_raw_table, ingest, raw_table
from quarry.session import checkpoint_root, run_folder
from quarry.sinks import tables
from quarry.sources.tables import read_table

TOP = 10  # products in a list
RANK, REGULARISATION = 8, 0.1
BLOCK_RATINGS = 2_000_000  # ratings for each block of users or products


class Taste(NamedTuple):
    """A fitted model, and the numbers by which it knows users and products."""
    model: ALSModel
    users: DataFrame  # user_id, user_number
    products: DataFrame  # object_id, object_number
    mean: float  # of all ratings; the model predicts what lies above or below it


def latest_reviews(docs: DataFrame) -> DataFrame:
    """(user_id, object_id, rating): the latest landing of every review that names both."""
    rows = docs.select("review_id", "user_id", F.col("product_id").alias("object_id"), "rating", "doc_seq")
    return (last_per_key(rows, ["review_id"], "doc_seq").select("user_id", "object_id", "rating")
            .where("user_id IS NOT NULL AND object_id IS NOT NULL"))


def _numbered(pairs: DataFrame, key: str, name: str) -> DataFrame:
    return row_number_global(pairs.select(key).distinct(), [F.col(key)], name).withColumn(name, F.col(name).cast("int"))


def learn(reviews: DataFrame) -> Taste | None:
    """Fit on the mean rating that each user gave each product; None if there is no rating."""
    checkpoint_root(reviews.sparkSession)
    rated = (reviews.where("rating IS NOT NULL").groupBy("user_id", "object_id")
             .agg(F.avg("rating").alias("rating")).checkpoint())
    count, mean = rated.agg(F.count("*"), F.avg("rating")).first()
    if not count:
        return None
    users, products = _numbered(rated, "user_id", "user_number"), _numbered(rated, "object_id", "object_number")
    blocks = count // BLOCK_RATINGS + 8
    als = ALS(userCol="user_number", itemCol="object_number", ratingCol="above_mean", rank=RANK, seed=1,
              regParam=REGULARISATION, numUserBlocks=blocks, numItemBlocks=blocks)
    rows = rated.join(users, "user_id").join(products, "object_id").withColumn("above_mean", F.col("rating") - mean)
    return Taste(als.fit(rows), users, products, mean)


def expected_ratings(taste: Taste, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, object_id) with ``expected``; pairs of an unknown user or product are left out."""
    known = pairs.join(taste.users, "user_id").join(taste.products, "object_id")
    return taste.model.transform(known).withColumn("expected", F.col("prediction") + taste.mean).drop(
        "prediction", "user_number", "object_number")


def best_unreviewed(taste: Taste, reviews: DataFrame, top: int = TOP) -> DataFrame:
    """(user_id, object_id, score): for every known user the best ``top`` products without a review by the user.

    A user with n reviewed products needs the best n + ``top`` of all, so that enough remain.  Users are
    asked for in groups whose need lies between two powers of two.
    """
    reviewed = reviews.select("user_id", "object_id").distinct()
    need = reviewed.groupBy("user_id").agg(F.ceil(F.log2(F.count("*") + top)).cast("int").alias("power"))
    users = taste.users.join(need, "user_id").checkpoint()
    parts = [taste.model.recommendForUserSubset(users.where(F.col("power") == power), 1 << power)
             for power in sorted(r[0] for r in users.select("power").distinct().collect())]
    found = (reduce(DataFrame.unionByName, parts).select("user_number", F.inline("recommendations"))
             .join(taste.users, "user_number").join(taste.products, "object_number")
             .select("user_id", "object_id", F.col("rating").cast("double").alias("score")))
    return found.join(reviewed, ["user_id", "object_id"], "left_anti")


def refresh_recommendations(spark: SparkSession, reviews: DataFrame, root: str, run_ts: datetime, top: int = TOP,
                            buckets: int = 64) -> None:
    """Rewrite the lists of the raw recommendations table under ``root`` from ``reviews``."""
    name = ensure_raw_table(spark, ROUTES, root, buckets)
    present = raw_table(spark, ROUTES).select("user_id", F.posexplode_outer("recommended_routes").alias("at", "object_id"))
    listed = present.groupBy("user_id", "object_id").agg((-F.min("at")).cast("double").alias("score"))
    taste = learn(reviews)
    if taste is not None:
        listed = listed.join(taste.users, "user_id", "left_anti")
    left = listed.where("object_id IS NOT NULL").join(reviews.select("user_id", "object_id").distinct(),
                                                      ["user_id", "object_id"], "left_anti")
    users = listed.select("user_id").distinct()
    if taste is not None:
        left, users = left.unionByName(best_unreviewed(taste, reviews, top)), users.unionByName(taste.users.select("user_id"))
    best = top_k_per_group(left, ["user_id"], [F.desc("score"), F.col("object_id")], top, ["object_id"], salts=4)
    lists = best.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "object_id"))).alias("best"))
    now = instant(run_ts)
    rows = users.join(lists, "user_id", "left").select(
        "user_id", F.coalesce(F.col("best.object_id"), F.array().cast("array<string>")).alias("recommended_routes"),
        now.alias("last_updated"), now.alias("created_at"), now.alias("updated_at"))
    tables.upsert(spark, rows, name, [ROUTES.key], keep=ROUTES.keep)


def route_recommendations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw recommendations table after the landed lists were ingested and then learned anew."""
    root = run_folder(spark, "recommend")
    ingest(spark, read_table(spark, data_dir, "route_docs"), ROUTES, root, SYNC_RUN_TS, buckets=16)
    refresh_recommendations(spark, latest_reviews(read_table(spark, data_dir, "review_docs")), root, SYNC_RUN_TS, buckets=16)
    return raw_table(spark, ROUTES).select(*ROUTES.schema.fieldNames())
