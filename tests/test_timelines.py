"""Events inside sessions, status periods and hourly series."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from quarry.operators.intervals import count_points_inside
from quarry.plans import timelines

JOBS = [(timelines.session_events_join, timelines.SESSION_EVENTS_JOIN_SQL),
        (timelines.ticket_status_history, timelines.TICKET_STATUS_HISTORY_SQL),
        (timelines.sensor_hourly_series, timelines.SENSOR_HOURLY_SERIES_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_points_inside_intervals_equal_all_pairs(spark):
    rng = random.Random(2)
    pick = lambda: rng.choice([None, *range(0, 20_000, 100)])
    intervals = [(k, rng.choice(["a", "a", "b", None]), pick(), pick()) for k in range(300)]
    points = [(rng.choice(["a", "b", "c", None]), pick()) for _ in range(300)]
    found = count_points_inside(
        spark.createDataFrame(intervals, "id int, key string, s long, e long").selectExpr(
            "id", "key", "timestamp_seconds(s) as start", "timestamp_seconds(e) as end"),
        spark.createDataFrame(points, "key string, t long").selectExpr("key", "timestamp_seconds(t) as at"))
    expected = {i: sum(key == k and t is not None and s <= t <= e for k, t in points)
                for i, key, s, e in intervals if None not in (key, s, e)}
    assert {r["id"]: r["points"] for r in found.collect()} == expected


def test_a_sensor_gap_of_years_is_filled(spark):
    rows = [("r", f"{d} 7:{m}", float(t), "In") for d, m, t in (("1-1-2015", "05", 20), ("1-1-2015", "59", 20), ("2-1-2025", "10", 20))]
    found = timelines.hourly_series(spark.createDataFrame(rows, "room_id string, noted_date string, temp double, out_in string"))
    hours = 3654 * 24 + 1
    total = found.agg(F.count("*"), F.count_distinct("reading_hour"), F.sum("readings"), F.min("reading_hour").cast("string")).first()
    assert tuple(total) == (hours, hours, 3, "2015-01-01 07:00:00")


def test_status_periods_ignore_copies_and_order(spark):
    # Made-up landings of one ticket: (minute, document number, status).
    rows = [(5, 3, "open"), (1, 1, "open"), (1, 1, "open"), (7, 4, "closed"), (7, 5, "open"), (9, 6, None), (9, 7, "closed"), (8, 8, "closed")]
    docs = spark.createDataFrame([("t", *r) for r in rows], "ticket_id string, minute int, doc_seq long, status string").selectExpr(
        "ticket_id", "doc_seq", "status", "timestamp_seconds(minute * 60) as landed_at")
    found = [(r["period_no"], r["status"], r["valid_from"].minute, r["valid_to"] and r["valid_to"].minute, r["landings"])
             for r in timelines.status_periods(docs).orderBy("period_no").collect()]
    assert found == [(1, "open", 1, 8, 3), (2, "closed", 8, None, 2)]
