"""Mirror runs: changes equal SQL over the landed documents, and the raw table equals the read."""

from __future__ import annotations

from datetime import datetime

import pytest

from compare import assert_same, duck
from quarry.plans import mirror
from quarry.plans.ingest import ROUTES, SESSIONS, raw_table
from quarry.sources.schemas import ROUTE_DOCS
from quarry.sources.tables import read_table

DAY1, DAY2, DAY3 = datetime(2026, 1, 1), datetime(2026, 1, 2), datetime(2026, 1, 3)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changes_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(mirror.sync_with_deletions(spark, path), duck(path), mirror.SYNC_WITH_DELETIONS_SQL)


def routes(spark, rows: dict):
    return spark.createDataFrame([(u, p, t, n, DAY1) for n, (u, (p, t)) in enumerate(rows.items())], ROUTE_DOCS)


def stored(spark):
    return {r["user_id"]: (r["recommended_routes"], r["created_at"], r["updated_at"])
            for r in raw_table(spark, ROUTES).collect()}


def test_rows_are_inserted_updated_and_deleted(spark, tmp_path):
    run = lambda rows, day: {r["row_key"]: r["change"] for r in mirror.mirror_collection(
        spark, routes(spark, rows), ROUTES, str(tmp_path), day, buckets=4).collect()}
    first = {"same": (["a", None], "2026-01-01T10:00:00Z"), "list": (["a", "b"], "2026-01-01"),
             **{f"gone{k}": (None, "2026-01-01") for k in range(20)}}
    assert run(first, DAY1) == dict.fromkeys(first, "inserted")
    second = {"same": (["a", None], "2026-01-01T12:00:00+02:00"), "list": (["b", "a"], "2026-01-01"),
              "new": ([], "2026-01-01"), "no time": (["a"], None)}
    assert run(second, DAY2) == {"list": "updated", "new": "inserted", **{f"gone{k}": "deleted" for k in range(20)}}
    after = {"same": (["a", None], DAY1, DAY1), "list": (["b", "a"], DAY1, DAY2), "new": ([], DAY2, DAY2)}
    assert stored(spark) == after  # at least one of the four buckets lost all its rows
    assert run(second, DAY3) == {} and run({}, DAY3) == {} and run({"x": (["a"], None)}, DAY3) == {}
    assert stored(spark) == after


def test_repeated_full_read_changes_nothing(spark, odd, tmp_path):
    docs = read_table(spark, odd, "session_docs")
    assert mirror.mirror_collection(spark, docs, SESSIONS, str(tmp_path), DAY1, buckets=4).count() > 0
    before = raw_table(spark, SESSIONS).orderBy("session_id").collect()
    assert mirror.mirror_collection(spark, docs, SESSIONS, str(tmp_path), DAY2, buckets=4).count() == 0
    assert raw_table(spark, SESSIONS).orderBy("session_id").collect() == before


def test_rows_move_once_on_each_side_and_are_kept_once(spark, tmp_path, monkeypatch):
    seen, staged = [], mirror.tables.staged
    monkeypatch.setattr(mirror.tables, "staged", lambda df: seen.append(df) or staged(df))
    docs = routes(spark, {"a": (["x"], "2026-01-01"), "b": (["y"], "2026-01-01")})
    for day in (DAY1, DAY2):
        mirror.mirror_collection(spark, docs, ROUTES, str(tmp_path), day, buckets=4)
    plan = seen[-1]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the stored rows, and those of the read
    assert seen[-1].columns == ["row_key", "bucket", "change", "row"]
