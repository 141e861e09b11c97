"""Count points inside intervals without pairing them.

A join of intervals with the points inside them makes a row for every pair, which grows with the
square of the rows where intervals of one key overlap.  The number of points inside an interval is
also the number up to its end less the number before its start, so running counts are enough:
they are taken within buckets of time, and each bucket starts from the count of
all earlier buckets of its key.  A key with very many rows spreads over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def count_points_inside(intervals: DataFrame, points: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """(id, points) of every whole interval: points of the same ``key`` with ``start <= at <= end``.

    ``intervals``: unique ``id``, ``key``, ``start``, ``end``; ``points``: ``key``, ``at``.  Intervals and points with a
    NULL in ``key`` or a time are left out.  An interval that ends before it starts has no points.
    """
    bucket = F.floor(F.unix_micros("at") / (bucket_seconds * 1_000_000)).cast("long")
    # Points of one instant lie between the starts (side -1) and the ends (side 1) of that instant.
    counted = (points.where("key is not null and at is not null").groupBy("key", "at").agg(F.count("*").alias("n"))
               .select("key", "at", F.lit(0).alias("side"), "n", F.lit(None).cast(intervals.schema["id"].dataType).alias("id")))
    whole = intervals.where("key is not null and start is not null and end is not null")
    edges = whole.select("key", "id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(-1).alias("side")),
        F.struct(F.col("end").alias("at"), F.lit(1).alias("side")))).alias("edge"))
    marks = counted.unionByName(edges.select("key", "edge.at", "edge.side", F.lit(0).cast("long").alias("n"), "id"))
    marks = marks.withColumn("bucket", bucket)

    by_key = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    before = (counted.withColumn("bucket", bucket).groupBy("key", "bucket").agg(F.sum("n").alias("n"))
              .unionByName(edges.select("key", F.col("edge.at").alias("at")).withColumn("bucket", bucket)
                           .select("key", "bucket", F.lit(0).cast("long").alias("n")).distinct())
              .groupBy("key", "bucket").agg(F.sum("n").alias("n"))
              .select("key", "bucket", F.coalesce(F.sum("n").over(by_key), F.lit(0)).alias("before")))
    inside = Window.partitionBy("key", "bucket").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0)
    running = (marks.withColumn("up_to", F.sum("n").over(inside)).where("side <> 0")
               .join(before, ["key", "bucket"], "left"))
    return running.groupBy("id").agg(
        F.greatest(F.coalesce(F.sum(F.col("side") * (F.col("up_to") + F.col("before"))), F.lit(0)), F.lit(0)).alias("points"))
