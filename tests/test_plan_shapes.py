"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import glob
from datetime import datetime

from quarry.plans import ingest, reports, sensor
from quarry.sinks.tables import session_conf
from quarry.sources.tables import read_table


def _plan(df) -> str:
    with session_conf(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_clip_bounds_reach_the_parquet_scan(spark, sf001):
    plan = _plan(sensor.sensor_daily_mean(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(temp" in scan and "LessThanOrEqual(temp" in scan


def test_reports_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(reports.user_activity_summary(spark, sf001))
    schema = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("pages_visited", "actions", "device"):
        assert unused not in schema


def test_a_large_bucket_is_merged_and_written_by_several_tasks(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "session_docs")
    small_parts = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                   "spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "1",
                   "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_conf(spark, small_parts):
        ingest.ingest(spark, docs, ingest.SESSIONS, str(tmp_path), datetime(2026, 4, 1), buckets=1)
    assert len(glob.glob(str(tmp_path / "delivery_sessions_raw" / "bucket=0" / "*.parquet"))) > 1
