"""Global row numbering without funnelling every row through one task.

``Window.orderBy(...)`` with no partition moves the whole input into a single
partition.  Instead the rows are range-partitioned and sorted by the ordering
(a normal distributed sort), each row gets its position inside its sorted
partition from ``monotonically_increasing_id`` (partition index in the upper
bits, row index in the lower 33 bits), and the row counts of all partitions
(one small row per partition) give each partition's starting offset.  Only
that per-partition count table is broadcast; its size is the number of
partitions, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import checkpoint_root

_ROW_BITS = 33


def row_number_global(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (ties broken by a unique column) for the
    numbering to be deterministic.  The sorted rows are kept in the shared
    checkpoint folder, so a lost executor cannot change their positions.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
                   .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
                   .checkpoint())
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition; the running sum over that tiny table runs in one task.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_mid", "_part", "_pos", "_offset")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    tie_breaker: Sequence[str], name: str = "rank", salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    A window over the whole group would sort a hot group (one manufacturer
    or country holding a third of the rows) in one task.  Instead each group
    is first split into ``salts`` sub-groups by a hash of ``tie_breaker``
    (columns that make ``order`` total); every sub-group keeps its own top
    ``k``, and the final ranking sorts at most ``k * salts`` rows per group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in tie_breaker]), F.lit(salts))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*groups, "_salt").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(first))
                  .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*groups).orderBy(*order)
    return (candidates.withColumn(name, F.row_number().over(final).cast("int"))
            .where(F.col(name) <= k))
