"""Keep one row per key, chosen by an explicit order.

Spark rows have no inherent order, so "first landed" and "last in file" are
expressed with an explicit ordering column (``doc_seq`` or the scan position)
and resolved with ``min_by`` / ``max_by`` in a single hash-partitioned
aggregation: partial aggregation runs map-side, no sort of the whole input is
needed, and a key with many rows never has to fit in one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: str | Column, fn) -> DataFrame:
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in keys] or df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in rest])
    picked = df.groupBy(*keys).agg(fn(row, order_col).alias("_row"))
    # keys come from the grouping, so that a join by them needs no second shuffle
    return picked.select(*[F.col(f"`{c}`" if c in keys else f"_row.`{c}`") for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``."""
    return _pick(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order``."""
    return _pick(df, keys, order, F.max_by)
