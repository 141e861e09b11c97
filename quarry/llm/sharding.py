"""Sharding: a two-pass external shuffle into shards whose row counts differ by at most one.

First pass: seeded hashes scatter whole rows evenly over buckets that fit in
memory, every bucket is put in a seeded random order (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and written to the shared checkpoint folder.  Second pass:
the buckets are laid end to end, cut into shards of equal length, and each shard
is written to a folder of its own.  Any row can land anywhere, so copies and
neighbours are spread, and no key can make a bucket or a shard large.  A bucket
meets one or two shards, so the number of files grows with the data only.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, run_folder
from quarry.sources.tables import read_table

SHARDS = 24
BUCKET_BYTES = 16 << 20


def shard_rows(rows: DataFrame, shards: int = SHARDS, seed: int = 29,
               bucket_bytes: int = BUCKET_BYTES, row_bytes: str | None = None) -> DataFrame:
    """All rows and columns plus ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in it).

    ``row_bytes`` names a column with the bytes that a row takes (default: 64
    each); it only sets the number of buckets.  Rows are told apart by their
    place in the input, so repeated rows, null ids and null texts are rows like any
    other.  An empty input gives an empty result.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    weight = F.coalesce(F.col(row_bytes), F.lit(0)) + 64 if row_bytes else F.lit(64)
    total = rows.agg(F.sum(weight)).first()[0] or 0
    buckets = max(1, int(total) // bucket_bytes + 1)
    scattered = (rows.select(F.struct(*rows.columns).alias("row"),
                             F.monotonically_increasing_id().alias("place"))
                 .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)))
                 .repartition(buckets, "bucket"))
    # Rows and buckets get a fixed order first: the same input gives the same shards.
    shuffled = (scattered.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("place", "row"))).alias("held"))
                .sortWithinPartitions("bucket")
                .select("bucket", F.posexplode(F.shuffle("held", F.lit(seed))).alias("pos", "entry"))
                .select("bucket", "pos", "entry.row"))
    path = f"{checkpoint_root(spark)}/buckets/{uuid.uuid4().hex}"
    shuffled.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(shuffled.schema).parquet(path)

    before = (stored.groupBy("bucket").count()  # one row per bucket
              .select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("start"),
                      F.sum("count").over(Window.partitionBy()).alias("all")))
    dealt = (stored.join(F.broadcast(before), "bucket").withColumn("at", F.col("start") + F.col("pos"))
             .withColumn("shard", F.expr(f"at * {shards} div all")))
    first = F.expr(f"(shard * all + {shards - 1}) div {shards}")  # of the shard's rows
    return dealt.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("at") - first).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> DataFrame:
    """Write rows that have ``shard`` and ``slot`` to one folder per shard, and return them as stored."""
    (dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
     .option("compression", "zstd").parquet(path))
    return dealt.sparkSession.read.schema(dealt.schema).parquet(path)


def shard_documents(docs: DataFrame) -> DataFrame:
    """``shard_rows`` with buckets sized by the documents' texts."""
    return shard_rows(docs.withColumn("_bytes", F.octet_length("text")), row_bytes="_bytes").drop("_bytes")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards; shard and slot of each, with the size and checksum of its stored text."""
    docs = read_table(spark, data_dir, "documents")
    stored = write_shards(shard_documents(docs), run_folder(spark, "sharded_documents"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return stored.select("doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
