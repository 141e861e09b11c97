"""Operators checked against brute force on made-up rows with a hot key and ties."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators.dedupe import first_per_key, last_per_key
from quarry.operators.rank import row_number_global, top_k_per_group


def _rows(n=5000, seed=7):
    rnd = random.Random(seed)
    # Made-up rows: group "hot" holds about a third of them; scores repeat often.
    return [("hot" if rnd.random() < 0.34 else f"g{rnd.randrange(40)}", i, rnd.randrange(50))
            for i in range(n)]


def test_row_number_global_is_a_total_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, id long, score long").repartition(13)
    got = [(r.id, r.rank) for r in row_number_global(df, [F.desc("score"), F.asc("id")]).collect()]
    want = sorted(rows, key=lambda r: (-r[2], r[1]))
    assert sorted(got, key=lambda x: x[1]) == [(r[1], i + 1) for i, r in enumerate(want)]


def test_top_k_per_group_with_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, id long, score long").repartition(9)
    got = sorted((r.grp, r.rank, r.id) for r in top_k_per_group(
        df, ["grp"], [F.desc("score"), F.asc("id")], 3, ["id"], salts=16).collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_first_and_last_per_key(spark):
    rows = [(r[0], r[1], r[2]) for r in _rows(2000)]
    df = spark.createDataFrame(rows, "grp string, id long, score long").repartition(7)
    first = {r.grp: r.id for r in first_per_key(df, ["grp"], "id").collect()}
    last = {r.grp: r.id for r in last_per_key(df, ["grp"], "id").collect()}
    for g in {r[0] for r in rows}:
        ids = [r[1] for r in rows if r[0] == g]
        assert first[g] == min(ids) and last[g] == max(ids)
