"""Streaming jobs: input split into several landed files, one file per
micro-batch, stopped half-way and restarted on the same checkpoint.  The
final tables must equal a brute-force answer over the whole table."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck
from quarry.plans import collections as coll
from quarry.plans import ingest
from quarry.streaming import ingest as streams

PIECES = 4


def _split(src: str, name: str, order: str | None) -> tuple[str, list[str]]:
    """Write table ``name`` as PIECES files (in ``order``) into a staging folder."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    staging = tempfile.mkdtemp(prefix="landing-staging-")
    step = -(-table.num_rows // PIECES)
    files = []
    for i in range(PIECES):
        path = os.path.join(staging, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return staging, files


def _land(files: list[str], landing: str) -> None:
    """Copy files in landing order; the file source orders them by modification time."""
    for f in files:
        target = shutil.copy(f, landing)
        stamp = 1_700_000_000 + int(os.path.basename(f).split("-")[-1].split(".")[0]) * 60
        os.utime(target, (stamp, stamp))


def _two_runs(spark, src, name, order, start):
    """Land half the files, run to the end, land the rest, restart on the same checkpoint."""
    _, files = _split(src, name, order)
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = tempfile.mkdtemp(prefix="stream-ck-")
    _land(files[:PIECES // 2], landing)
    start(streams.read_stream(spark, landing, name, files_per_batch=1), checkpoint)
    _land(files[PIECES // 2:], landing)
    start(streams.read_stream(spark, landing, name, files_per_batch=1), checkpoint)


LATEST_EVENTS_SQL = f"""
SELECT event_id, {coll.iso_utc_sql('timestamp')} AS timestamp, event_type, details
FROM event_docs WHERE timestamp IS NOT NULL AND event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY doc_seq DESC) = 1"""

LATEST_SESSIONS_SQL = f"""
SELECT session_id, user_id, {coll.iso_utc_sql('start_time')} AS start_time,
       {coll.iso_utc_sql('end_time')} AS end_time, pages_visited AS route_points, device,
       actions AS driver_actions
FROM session_docs WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY doc_seq DESC) = 1"""

LATEST_TICKETS_SQL = f"""
SELECT ticket_id, user_id, status, issue_type, {coll.iso_utc_sql('created_at')} AS created_at,
       CAST(coalesce(len(messages), 0) AS INTEGER) AS messages_count
FROM ticket_docs
WHERE user_id IS NOT NULL AND status IS NOT NULL AND issue_type IS NOT NULL
  AND created_at IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY doc_seq DESC) = 1"""


@pytest.mark.parametrize("c,sql,columns", [
    (ingest.EVENTS, LATEST_EVENTS_SQL, ["event_id", "timestamp", "event_type", "details"]),
    (ingest.SESSIONS, LATEST_SESSIONS_SQL, ["session_id", "user_id", "start_time", "end_time",
                                            "route_points", "device", "driver_actions"]),
    (ingest.TICKETS, LATEST_TICKETS_SQL, ["ticket_id", "user_id", "status", "issue_type",
                                          "created_at", "messages_count"]),
], ids=["events", "sessions", "tickets"])
def test_upsert_stream_restart(spark, odd, c, sql, columns):
    root = tempfile.mkdtemp(prefix="stream-root-")
    name = f"test_stream_{c.table}"

    def start(stream, ck):
        streams.start_upsert_stream(spark, stream, c, name, root, ck)

    _two_runs(spark, odd, c.source, "doc_seq", start)
    assert_same(spark.table(name).select(*columns), duck(odd), sql)
    quarantined = spark.read.parquet(f"{root}/_quarantine/{c.table}")
    assert quarantined.count() > 0


def test_dedupe_stream_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-root-")
    name = "test_stream_first_events"

    def start(stream, ck):
        streams.start_dedupe_stream(spark, stream, name, root, ck)

    _two_runs(spark, odd, "event_docs", "doc_seq", start)
    out = spark.table(name).select(*streams.DEDUPE_SCHEMA.fieldNames())
    assert_same(out, duck(odd), streams.STREAM_EVENTS_DEDUPE_SQL)


def test_bad_events_stream_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-root-")

    def start(stream, ck):
        streams.start_bad_events_stream(spark, stream, root, ck)

    _two_runs(spark, odd, "event_docs", "doc_seq", start)
    assert_same(streams.read_bad_events_daily(spark, root), duck(odd), streams.STREAM_BAD_EVENTS_DAILY_SQL)


def test_sensor_means_stream_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-root-")
    name = "test_stream_sensor_means"

    def start(stream, ck):
        streams.start_sensor_means_stream(spark, stream, name, root, ck)

    _two_runs(spark, odd, "sensor_readings", None, start)
    assert_same(streams.read_sensor_means(spark, name), duck(odd), streams.STREAM_SENSOR_DAILY_MEAN_SQL)


def test_replayed_batches_count_once(spark, odd):
    """A batch applied again after a failure (same batch id) changes nothing."""
    from pyspark.sql import functions as F
    from quarry.sinks import tables
    from quarry.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="stream-root-")
    name = "test_replay_versions"
    tables.ensure_bucketed_table(spark, name, f"{root}/versions", streams.EVENT_VERSIONS_SCHEMA, 4)
    docs = read_table(spark, odd, "event_docs")
    split = docs.approxQuantile("doc_seq", [0.5], 0.0)[0]
    first, rest = docs.where(F.col("doc_seq") <= split), docs.where(F.col("doc_seq") > split)
    for batch_id, batch in ((0, first), (0, first), (1, rest), (1, rest)):
        streams.bad_events_batch(spark, batch, batch_id, name, root)
    assert_same(streams.read_bad_events_daily(spark, root), duck(odd), streams.STREAM_BAD_EVENTS_DAILY_SQL)

    upsert_root = tempfile.mkdtemp(prefix="stream-root-")
    target = "test_replay_events"
    c = ingest.EVENTS
    tables.ensure_bucketed_table(spark, target, f"{upsert_root}/t", streams.stream_table_schema(c), 4)
    for batch_id, batch in ((0, first), (0, first), (1, rest), (1, rest)):
        streams.upsert_batch(spark, batch, batch_id, c, target, upsert_root)
    assert_same(spark.table(target).select("event_id", "timestamp", "event_type", "details"),
                duck(odd), LATEST_EVENTS_SQL)


def test_upsert_stream_from_json_lines(spark, odd):
    """Sessions landed as JSON-lines exports stream into the same table as Parquet landings."""
    table = pq.read_table(os.path.join(odd, "session_docs.parquet")).sort_by("doc_seq").to_pandas()
    landing = tempfile.mkdtemp(prefix="landing-json-")
    half = len(table) // 2
    for i, part in enumerate((table.iloc[:half], table.iloc[half:])):
        part.to_json(os.path.join(landing, f"session_docs-{i:02d}.json"), orient="records",
                     lines=True, date_format="iso", force_ascii=False)
    root = tempfile.mkdtemp(prefix="stream-root-")
    name = "test_stream_sessions_json"
    streams.start_upsert_stream(spark, streams.read_stream(spark, landing, "session_docs", 1, fmt="json"),
                                ingest.SESSIONS, name, root, tempfile.mkdtemp(prefix="stream-ck-"))
    columns = ["session_id", "user_id", "start_time", "end_time", "route_points", "device",
               "driver_actions"]
    assert_same(spark.table(name).select(*columns), duck(odd), LATEST_SESSIONS_SQL)


@pytest.mark.parametrize("job,sql", [
    (streams.stream_events_dedupe, streams.STREAM_EVENTS_DEDUPE_SQL),
    (streams.stream_bad_events_daily, streams.STREAM_BAD_EVENTS_DAILY_SQL),
    (streams.stream_sensor_daily_mean, streams.STREAM_SENSOR_DAILY_MEAN_SQL),
], ids=["dedupe", "bad_events", "sensor_means"])
def test_stream_jobs_over_a_whole_table(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
