"""The cleaned CSV folder gives back every text, and both loads read nothing else."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import date, datetime, timedelta

import pytest

from compare import duck
from quarry.plans import sensor
from quarry.sinks import csv_files, tables

TEXTS = [None, "", " a ", "\t", "a\nb", "a\rb", "a\r\nb", "\n", '"', '""', 'a"b', "\\", "a\\", '\\"', ",", "#x", "null", "é漢", "\u0000"]


def test_texts_survive_a_csv_folder(spark, tmp_path):
    rows = [(a, b, k / 7, date(2026, 1, 1 + k)) for k, (a, b) in enumerate(zip(TEXTS, TEXTS[::-1], strict=True))]
    written = spark.createDataFrame(rows, "a string, b string, c double, d date")
    csv_files.write_csv(written.repartition(3), str(tmp_path / "csv"))
    assert sorted(map(tuple, csv_files.read_csv(spark, str(tmp_path / "csv"), written.schema).collect()), key=str) == sorted(rows, key=str)


def test_cleaning_keeps_texts_and_rows(spark, tmp_path):
    rows = [(" id ", t, "1-1-2026 7:05", 20.0, "In") for t in TEXTS]
    readings = spark.createDataFrame(rows, "id string, room_id string, noted_date string, temp double, out_in string")
    sensor.transform_readings(readings, str(tmp_path / "cleaned"), str(tmp_path / "extremes"))
    found = sensor.read_cleaned_csv(spark, str(tmp_path / "cleaned")).collect()
    assert sorted((r["id"], r["room_id"]) for r in found if r["room_id"]) == sorted((" id ", t) for t in TEXTS if t)
    assert len(found) == len(TEXTS) and sum(r["room_id"] == "" for r in found) == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loads_from_csv_keep_the_last_recent_row(spark, request, folder):
    path = request.getfixturevalue(folder)
    cutoff = sensor.INCREMENTAL_TODAY - timedelta(days=sensor.INCREMENTAL_DAYS_BACK)
    expected = duck(path).execute(f"""
        WITH r AS (SELECT *, CAST(strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS day
                   FROM read_parquet('{path}/sensor_readings.parquet', file_row_number = true) WHERE out_in = 'In'),
        b AS (SELECT quantile_cont(temp, 0.05) AS lo, quantile_cont(temp, 0.95) AS hi FROM r)
        SELECT id, room_id, day, temp, out_in FROM r, b WHERE temp BETWEEN lo AND hi
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY day >= DATE '{cutoff}' DESC, file_row_number DESC) = 1""").fetchall()
    found = sensor.weather_cleaned_csv_load(spark, path).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    assert {r["loaded_at"] for r in found} == {sensor.INCREMENTAL_T1}


def test_another_process_goes_on_from_the_folder(spark, sf001, tmp_path):
    cleaned, table = str(tmp_path / "cleaned"), str(tmp_path / "weather")
    readings = sensor.ordered_readings(spark, os.path.join(sf001, "sensor_readings.parquet"))
    sensor.transform_readings(readings, cleaned, str(tmp_path / "extremes"))
    sensor.load_full_csv(spark, cleaned, "weather_two_processes", table, datetime(2026, 1, 1), buckets=4)
    rows = sensor.weather_table(spark, "weather_two_processes").count()
    code = ("import sys; from datetime import date, datetime; from quarry.session import build_session;"
            "from quarry.plans import sensor; s = build_session(master='local[2]', extra={'spark.sql.warehouse.dir': sys.argv[3],"
            "'spark.sql.shuffle.partitions': '4'});"
            "print('WROTE', sensor.load_incremental_csv(s, sys.argv[1], 'weather', sys.argv[2], date(2025, 12, 31), datetime(2026, 1, 2)),"
            "sensor.weather_table(s, 'weather').count())")
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code, cleaned, table, str(tmp_path / "warehouse")], cwd=here,
                         capture_output=True, text=True, timeout=300)
    assert f"WROTE True {rows}" in out.stdout, out.stderr[-2000:]


def test_missing_folders_and_empty_increments(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        sensor.load_full_csv(spark, str(tmp_path / "none"), "weather_none", str(tmp_path / "w"), datetime(2026, 1, 1))
    readings = sensor.ordered_readings(spark, os.path.join(sf001, "sensor_readings.parquet"))
    sensor.transform_readings(readings, str(tmp_path / "cleaned"), str(tmp_path / "extremes"))
    wrote = sensor.load_incremental_csv(spark, str(tmp_path / "cleaned"), "weather_late", str(tmp_path / "w"), date(2030, 1, 1),
                                        datetime(2030, 1, 1), buckets=4)
    assert wrote is False and tables.read_table(spark, "weather_late").count() == 0
