"""Table loads and upserts checked against brute-force answers."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from quarry.plans import collections as coll
from quarry.plans import ingest, sensor
from quarry.session import run_folder
from quarry.sources.tables import read_table


def _cleaned_in_file_order(folder: str) -> pd.DataFrame:
    df = pq.read_table(os.path.join(folder, "sensor_readings.parquet")).to_pandas()
    indoor = df[df["out_in"] == "In"]
    temps = indoor["temp"].dropna().to_numpy()
    lo, hi = np.percentile(temps, [5, 95])
    kept = indoor[(indoor["temp"] >= lo) & (indoor["temp"] <= hi)].copy()
    kept["noted_date"] = pd.to_datetime(kept["noted_date"], format="%d-%m-%Y %H:%M").dt.date
    return kept


def _rows(df: pd.DataFrame, loaded) -> set:
    return {(r.id, r.room_id, r.noted_date, r.temp, r.out_in, loaded[r.id]) for r in df.itertuples()}


def test_full_load_keeps_last_row_per_id(spark, sf001):
    kept = _cleaned_in_file_order(sf001)
    last = kept.groupby("id").tail(1)
    loaded = {i: sensor.FULL_LOAD_RUN_TS for i in last["id"]}
    got = {tuple(r) for r in sensor.sensor_full_load(spark, sf001).collect()}
    assert got == _rows(last, loaded)


def test_incremental_load_upserts_recent_days(spark, sf001):
    kept = _cleaned_in_file_order(sf001)
    cutoff = sensor.INCREMENTAL_TODAY - timedelta(days=sensor.INCREMENTAL_DAYS_BACK)
    before = kept[kept["noted_date"] < cutoff].groupby("id").tail(1)
    recent = kept[kept["noted_date"] >= cutoff].groupby("id").tail(1)
    loaded = {i: sensor.INCREMENTAL_T1 for i in before["id"]}
    for i in recent["id"]:
        loaded.setdefault(i, sensor.INCREMENTAL_T2)
    merged = pd.concat([before[~before["id"].isin(recent["id"])], recent])
    got = {tuple(r) for r in sensor.sensor_incremental_load(spark, sf001).collect()}
    assert got == _rows(merged, loaded)


def test_full_load_fails_on_missing_source(spark):
    with pytest.raises(FileNotFoundError):
        sensor.sensor_full_load(spark, tempfile.mkdtemp(prefix="no-data-"))


def test_incremental_load_skips_empty_increment(spark, sf001):
    readings = sensor.ordered_readings(spark, os.path.join(sf001, "sensor_readings.parquet"))
    root = run_folder(spark, "test_weather")
    sensor.load_full(spark, readings, "weather_empty_inc", f"{root}/w", datetime(2026, 1, 1))
    before = spark.table("weather_empty_inc").count()
    wrote = sensor.load_incremental(spark, readings, "weather_empty_inc", datetime(2030, 1, 1).date(),
                                    datetime(2030, 1, 1), 3)
    assert wrote is False and spark.table("weather_empty_inc").count() == before


SESSIONS_TWO_RUNS_SQL = f"""
WITH docs AS (SELECT *, landed_at < TIMESTAMP '{ingest.TWO_RUN_SPLIT.isoformat(sep=' ')}' AS first_run
              FROM session_docs),
firsts AS (SELECT * FROM docs
           QUALIFY row_number() OVER (PARTITION BY session_id, first_run ORDER BY doc_seq) = 1),
ok AS (SELECT session_id, first_run, user_id, {coll.iso_utc_sql('start_time')} AS start_time
       FROM firsts WHERE user_id IS NOT NULL AND {coll.iso_utc_sql('start_time')} IS NOT NULL
         AND {coll.iso_utc_sql('end_time')} IS NOT NULL),
r1 AS (SELECT * FROM ok WHERE first_run), r2 AS (SELECT * FROM ok WHERE NOT first_run)
SELECT coalesce(r2.session_id, r1.session_id) AS session_id,
       coalesce(r2.user_id, r1.user_id) AS user_id,
       coalesce(r2.start_time, r1.start_time) AS start_time,
       CASE WHEN r1.session_id IS NOT NULL THEN TIMESTAMP '{ingest.TWO_RUN_R1.isoformat(sep=' ')}'
            ELSE TIMESTAMP '{ingest.TWO_RUN_R2.isoformat(sep=' ')}' END AS created_at,
       CASE WHEN r2.session_id IS NOT NULL THEN TIMESTAMP '{ingest.TWO_RUN_R2.isoformat(sep=' ')}'
            ELSE TIMESTAMP '{ingest.TWO_RUN_R1.isoformat(sep=' ')}' END AS updated_at
FROM r1 FULL OUTER JOIN r2 USING (session_id)"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sessions_two_run_upsert(spark, request, folder):
    path = request.getfixturevalue(folder)
    out = ingest.sessions_two_run_upsert(spark, path).select(
        "session_id", "user_id", "start_time", "created_at", "updated_at")
    assert_same(out, duck(path), SESSIONS_TWO_RUNS_SQL)


def test_tickets_two_run_upsert_stamps_updates(spark, sf001):
    out = ingest.tickets_two_run_upsert(spark, sf001)
    docs = read_table(spark, sf001, "ticket_docs")
    late = docs.where(F.col("landed_at") >= F.lit(ingest.TWO_RUN_SPLIT)).select("ticket_id").distinct()
    early = docs.where(F.col("landed_at") < F.lit(ingest.TWO_RUN_SPLIT)).select("ticket_id").distinct()
    updated = out.join(late, "ticket_id").join(early, "ticket_id")
    assert updated.count() > 0
    assert updated.where(F.col("updated_at") != F.lit(ingest.TWO_RUN_R2)).count() == 0
    assert out.groupBy("ticket_id").count().where("count > 1").count() == 0


def test_ingest_writes_nothing_for_empty_source(spark, sf001):
    docs = read_table(spark, sf001, "event_docs").limit(0)
    root = run_folder(spark, "test_empty_ingest")
    counts = ingest.ingest(spark, docs, ingest.EVENTS, root, datetime(2026, 1, 1), buckets=4)
    assert counts["written"] == 0
    assert ingest.raw_table(spark, ingest.EVENTS).count() == 0


def test_ingest_same_run_twice_changes_only_updated_at(spark, sf001):
    docs = read_table(spark, sf001, "session_docs")
    root = run_folder(spark, "test_rerun_ingest")
    ingest.ingest(spark, docs, ingest.SESSIONS, root, datetime(2026, 1, 1), buckets=4)
    first = ingest.raw_table(spark, ingest.SESSIONS).drop("updated_at").collect()
    ingest.ingest(spark, docs, ingest.SESSIONS, root, datetime(2026, 1, 2), buckets=4)
    second = ingest.raw_table(spark, ingest.SESSIONS).drop("updated_at").collect()
    assert sorted(map(str, first)) == sorted(map(str, second))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_sessions_json_round_trip(spark, request, folder):
    import json
    from quarry.plans import reports

    path = request.getfixturevalue(folder)
    docs = pq.read_table(os.path.join(path, "session_docs.parquet")).to_pylist()
    first = {}
    for d in sorted(docs, key=lambda d: d["doc_seq"]):
        first.setdefault(d["session_id"], d)
    kept = [d for d in first.values() if d["user_id"] is not None and d["start_time"] is not None
            and d["end_time"] is not None]

    def dump(v):
        if v is None:
            return None
        if isinstance(v, dict):
            v = {k: x for k, x in v.items() if x is not None}
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    want = sorted((d["session_id"], dump(d["pages_visited"]), dump(d["device"]), dump(d["actions"]))
                  for d in kept)
    got = sorted(tuple(r) for r in reports.export_sessions_json(spark, path).collect())
    assert got == want


def test_sync_all_collections_fills_every_raw_table(spark, sf001):
    counts = {r.table_name: r.rows for r in ingest.sync_all_collections(spark, sf001).collect()}
    con = duck(sf001)
    want = {
        "delivery_sessions_raw": ingest.INGEST_DELIVERY_SESSIONS_SQL,
        "delivery_events_raw": ingest.INGEST_DELIVERY_EVENTS_SQL,
        "delivery_tickets_raw": ingest.INGEST_DELIVERY_TICKETS_SQL,
        "route_recommendations_raw": ingest.INGEST_ROUTE_RECOMMENDATIONS_SQL,
        "quality_checks_raw": ingest.INGEST_QUALITY_CHECKS_SQL,
    }
    assert counts == {t: con.execute(f"SELECT count(*) FROM ({q})").fetchone()[0] for t, q in want.items()}
