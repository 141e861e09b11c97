"""Approximate forms of the sensor and session jobs for very large inputs.

- Percentiles come from ``percentile_approx`` (a mergeable quantile sketch
  per task, merged map-side): memory per task is bounded by the accuracy,
  not by the number of distinct temperatures, and the returned values are
  values present in the data with rank error at most ``1 / accuracy``.
- Distinct users per day come from ``approx_count_distinct`` (HyperLogLog++),
  a fixed-size register array per group instead of a set of user ids.
- Heavy recommended products are counted with a partially aggregated
  ``groupBy``; the threshold then keeps every product at or above 2% of users
  and none below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import local_minute_date
from quarry.plans import collections as coll
from quarry.plans.sensor import CLEAN_COLUMNS, indoor
from quarry.sources.tables import read_table

# Rank error of the percentile sketch: 1 / PERCENTILE_ACCURACY of the row count.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Heavy products: every product with users >= HEAVY_SHARE * U is returned,
# none with users < LIGHT_SHARE * U; the cut sits between the two.
HEAVY_SHARE = 0.02
LIGHT_SHARE = 0.01


def approx_bounds(readings: DataFrame, lo: float = 0.05, hi: float = 0.95,
                  accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """One row: exact n and sketch percentiles ``lo`` / ``hi`` of non-null indoor temp."""
    rows = indoor(readings).where(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [lo, hi], accuracy)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p95"))


def approx_clean(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Indoor readings clipped to sketch percentile bounds (null temp dropped)."""
    row = approx_bounds(readings, accuracy=accuracy).first()
    rows = indoor(readings)
    if row["p05"] is None:
        rows = rows.where(F.lit(False))
    else:
        rows = rows.where(F.col("temp").between(F.lit(row["p05"]), F.lit(row["p95"])))
    return rows.select("id", "room_id", local_minute_date("noted_date").alias("noted_date"),
                       "temp", "out_in").select(*CLEAN_COLUMNS)


def daily_active_users(sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return sessions.groupBy(F.col("start_date").alias("activity_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("sessions"))


def heavy_products(routes: DataFrame, heavy: float = HEAVY_SHARE,
                   light: float = LIGHT_SHARE) -> DataFrame:
    """Products whose user count clears the cut between ``light`` and ``heavy`` shares."""
    users = routes.agg(F.count(F.lit(1)).alias("u")).first()["u"]
    cut = (heavy + light) / 2 * users
    per_product = (routes.select(F.explode(F.array_compact(F.array_distinct("products")))
                                 .alias("product"))
                   .groupBy("product").agg(F.count(F.lit(1)).alias("users")))
    return per_product.where(F.col("users") >= F.lit(cut)).select(
        "product", F.col("users").cast("double").alias("users_estimate"))


# ------------------------------------------------------------- entry points

def approx_sensor_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_bounds(read_table(spark, sf_dir, "sensor_readings"))


def approx_clean_sensor_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_clean(read_table(spark, sf_dir, "sensor_readings"))


def approx_daily_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_active_users(coll.sessions(read_table(spark, sf_dir, "session_docs")))


def approx_heavy_recommended_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return heavy_products(coll.routes(read_table(spark, sf_dir, "route_docs")))
