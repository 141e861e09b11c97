"""One writer at a time on a table."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from compare import assert_same, duck
from quarry.plans import ingest
from quarry.sinks import tables
from quarry.sinks.leases import LeaseHeld, TableLease
from quarry.streaming import ingest as streams


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_competing_writers_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(streams.sessions_sync_with_lease(spark, path), duck(path), streams.SESSIONS_SYNC_WITH_LEASE_SQL)


def test_a_lease_passes_on_only_when_it_ends(spark, tmp_path):
    minute = [0]

    def writer(name: str) -> TableLease:
        return TableLease(spark, str(tmp_path / "table"), name, lambda: datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minute[0]))

    a, b = writer("a"), writer("b")
    with pytest.raises(LeaseHeld):
        a.check()
    a.take()
    minute[0] = 9
    with pytest.raises(LeaseHeld):
        b.take()
    a.take()  # renewed
    minute[0] = 15
    a.check()
    with pytest.raises(LeaseHeld):
        b.take()
    minute[0] = 19
    with pytest.raises(LeaseHeld):
        a.check()  # run out
    b.take()
    with pytest.raises(LeaseHeld):
        a.take()
    a.release()  # not its own any more
    b.check()
    b.release()
    a.take()
    a.check()
    assert len([f for f in (tmp_path / "_leases" / "table").iterdir() if f.name.isdigit()]) <= 3


def test_a_writer_that_lost_its_lease_changes_nothing(spark, sf001, tmp_path, monkeypatch):
    docs, root = streams.read_stream(spark, sf001, "route_docs"), str(tmp_path)
    streams.start_upsert_stream(spark, docs.where("doc_seq % 2 = 0"), ingest.ROUTES, "leased_routes", root, f"{root}/c1")
    before = tables.read_table(spark, "leased_routes").count()

    def lose(*args, put=tables.merge_rows, **kwargs):  # another writer takes over while rows are merged
        other = TableLease(spark, f"{root}/{ingest.ROUTES.table}", "other", lambda: datetime.now(timezone.utc) + timedelta(hours=1))
        other.take()
        return put(*args, **kwargs)

    monkeypatch.setattr(tables, "merge_rows", lose)
    with pytest.raises(StreamingQueryException, match="no longer holds"):
        streams.start_upsert_stream(spark, docs, ingest.ROUTES, "leased_routes", root, f"{root}/c2")
    assert tables.read_table(spark, "leased_routes").count() == before
