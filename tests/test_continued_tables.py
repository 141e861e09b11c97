"""Tables that another process goes on with: new catalog entries over stored files."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import datetime, timezone

from pyspark.sql import functions as F

from quarry.functions.numbers import rounded_units
from quarry.functions.times import iso_instant
from quarry.plans import ingest
from quarry.session import checkpoint_root
from quarry.sinks import tables
from quarry.sources.tables import read_table
from quarry.streaming import ingest as streams

R1, R2 = datetime(2026, 2, 15), datetime(2026, 4, 1)


def _forget(spark, name: str) -> None:
    """What a new process sees: the files are there, the catalog entry is not."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_a_second_process_keeps_stored_rows_and_the_bucket_count(spark, sf001, tmp_path):
    docs, root = read_table(spark, sf001, "event_docs"), str(tmp_path)
    ids = docs.select("event_id").distinct().count()
    name = ingest.qualified(ingest.EVENTS)
    ingest.ingest(spark, docs.where("doc_seq % 2 = 0"), ingest.EVENTS, root, R1, buckets=4)
    _forget(spark, name)
    ingest.ingest(spark, docs.where("doc_seq % 2 = 1"), ingest.EVENTS, root, R2, buckets=8)
    stored = ingest.raw_table(spark, ingest.EVENTS)
    assert stored.count() == stored.select("event_id").distinct().count() == ids


def test_a_table_name_can_move_to_another_folder_and_back(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "route_docs")
    for folder, part in (("a", "doc_seq % 2 = 0"), ("b", "true"), ("a", "doc_seq % 2 = 1")):
        ingest.ingest(spark, docs.where(part), ingest.ROUTES, str(tmp_path / folder), R1, buckets=4)
    assert ingest.raw_table(spark, ingest.ROUTES).count() == docs.select("user_id").distinct().count()


def test_streams_read_folder_tables_and_go_on_after_a_restart(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "event_docs")
    landing, root, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    docs.where("doc_seq % 2 = 0").repartition(3).write.parquet(f"{landing}/event_docs.parquet")

    def go_on() -> None:
        stream = streams.read_stream(spark, landing, "event_docs")
        streams.start_upsert_stream(spark, stream, ingest.EVENTS, "continued_events", root, checkpoint)

    go_on()
    _forget(spark, "continued_events")
    docs.where("doc_seq % 2 = 1").repartition(2).write.parquet(f"{landing}/event_docs_later.parquet")
    go_on()
    stored = tables.read_table(spark, "continued_events")
    assert stored.count() == docs.select("event_id").distinct().count()


def test_upserts_leave_no_copies_behind(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "route_docs")
    for _ in range(2):
        ingest.ingest(spark, docs, ingest.ROUTES, str(tmp_path), R1, buckets=4)
    staged = checkpoint_root(spark).removeprefix("file:") + "/staged"
    assert not os.path.exists(staged) or os.listdir(staged) == []


def test_run_times_mean_utc_in_any_time_zone():
    code = ("import time; from datetime import datetime; from pyspark.sql import SparkSession;"
            "from quarry.functions.times import instant;"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate();"
            "print('SECONDS', s.range(1).select(instant(datetime(2026, 2, 15)).cast('long')).first()[0])")
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], cwd=here, env=os.environ | {"TZ": "America/New_York"},
                         capture_output=True, text=True, timeout=120)
    assert f"SECONDS {int(datetime(2026, 2, 15, tzinfo=timezone.utc).timestamp())}" in out.stdout


def test_only_iso_times_are_read(spark):
    texts = ["10:15", "2026", "2026-02-14", "2026-02-14T10:15:00Z", "2026-02-14T10:15:00.5+02:00", "14.02.2026", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = {r["i"] for r in rows.where(iso_instant("t").isNotNull()).collect()}
    assert read == {2, 3, 4}


def test_rounding_is_exact_for_large_sums(spark):
    pairs = [(45_000_000_000_001 + 7_777_777 * k, 500_000_003 + 1_234_567 * k) for k in range(2000)]
    rows = spark.createDataFrame(pairs, "n long, d long").select("n", "d", rounded_units(F.col("n"), F.col("d")).alias("u"))
    assert all(r["u"] == (200 * r["n"] + r["d"]) // (2 * r["d"]) for r in rows.collect())
