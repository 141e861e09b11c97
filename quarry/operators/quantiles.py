"""Exact percentiles in bounded memory, whatever the number of distinct values.

``percentile`` keeps a counter for every distinct value and merges them all in one task.  Here an approximate
percentile gives a value just below and one just above the wanted place; counting the rows on
either side of both tells where the place really is, and the search goes on between them.  A pass leaves
about one row in thousands, and few enough values are sorted at the end.
"""

from __future__ import annotations

from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000  # of the approximate percentiles: their places are off by one row in so many
FEW = 10_000  # values that are sorted on the driver


def _around(fraction: float) -> list[float]:
    return [max(fraction - 2 / ACCURACY, 0.0), min(fraction + 2 / ACCURACY, 1.0)]


def _inside(low: float | None, high: float | None) -> F.Column:
    """Condition for values strictly between two bounds; None is no bound."""
    return (F.lit(True) if low is None else F.col("v") > low) & (F.lit(True) if high is None else F.col("v") < high)


def _counts(a: float, b: float) -> list[F.Column]:
    """How many values are below ``a``, equal to it, between ``a`` and ``b``, and equal to ``b`` alone."""
    v = F.col("v")
    return [F.count_if(v < a), F.count_if(v == a), F.count_if((v > a) & (v < b)), F.count_if((v == b) & F.lit(a != b))]


def _value_at(values: DataFrame, place: int, size: int, near: list[float], counts: list[int], few: int) -> float:
    """The value at ``place`` (from 0) of all ``size`` sorted values, which is likely between the two ``near`` ones."""
    low = high = None
    while True:
        (a, b), (less, same, between, other) = near, counts
        if place < less:
            high, size = a, less
        elif place < less + same:
            return a
        elif place < less + same + between:
            low, high, place, size = a, b, place - less - same, between
        elif place < less + same + between + other:
            return b
        else:
            known = less + same + between + other
            low, place, size = b, place - known, size - known
        left = values.where(_inside(low, high))
        if size <= few:
            return sorted(r["v"] for r in left.collect())[place]
        near = left.agg(F.percentile_approx("v", _around(place / (size - 1)), ACCURACY)).first()[0]
        counts = list(left.agg(*_counts(*near)).first())


def exact_percentiles(rows: DataFrame, column: str, fractions: list[float], few: int = FEW) -> tuple[int, list[float | None]]:
    """Number of non-null values of ``column`` and its percentiles with linear interpolation, as ``percentile`` gives them.

    Without values every percentile is None.
    """
    values = rows.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    around = [x for f in fractions for x in _around(f)]
    size, near = values.agg(F.count("*"), F.percentile_approx("v", around, ACCURACY)).first()
    if not size:
        return 0, [None] * len(fractions)
    pairs = [near[k:k + 2] for k in range(0, len(near), 2)]
    counts = list(values.agg(*[c for pair in pairs for c in _counts(*pair)]).first())
    found: list[float | None] = []
    for k, fraction in enumerate(fractions):
        at = fraction * (size - 1)
        known = pairs[k], counts[4 * k:4 * k + 4], few
        lower = _value_at(values, floor(at), size, *known)
        upper = lower if at == floor(at) else _value_at(values, floor(at) + 1, size, *known)
        found.append(lower if lower == upper else (floor(at) + 1 - at) * lower + (at - floor(at)) * upper)
    return size, found
