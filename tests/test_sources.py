"""Readers of landed exports: sensor CSV with its original header, JSON-lines documents."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq

from compare import rows_of
from quarry.plans import collections as coll
from quarry.plans import sensor
from quarry.sources import schemas
from quarry.sources.tables import read_json_documents, read_sensor_csv, read_table


def test_sensor_csv_export_cleans_like_the_table(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "sensor_readings.parquet")).to_pylist()
    path = tmp_path / "export.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(["id", "room_id/id", "noted_date", "temp", "out/in"])
        for r in table:
            w.writerow([r["id"], r["room_id"], r["noted_date"],
                        "" if r["temp"] is None else repr(r["temp"]), r["out_in"]])
    from_csv = read_sensor_csv(spark, str(path))
    assert from_csv.columns == ["id", "room_id", "noted_date", "temp", "out_in"]
    from_table = read_table(spark, sf001, "sensor_readings")
    assert rows_of(sensor.clean_readings(from_csv)) == rows_of(sensor.clean_readings(from_table))


def test_json_lines_documents_ingest_like_the_table(spark, odd, tmp_path):
    docs = pq.read_table(os.path.join(odd, "ticket_docs.parquet")).to_pandas()
    path = tmp_path / "ticket_docs.json"
    docs.to_json(path, orient="records", lines=True, date_format="iso", force_ascii=False)
    from_json = read_json_documents(spark, str(path), "ticket_docs")
    from_table = read_table(spark, odd, "ticket_docs")
    assert rows_of(coll.tickets(from_json)) == rows_of(coll.tickets(from_table))


def test_old_and_new_field_names_are_read_together(spark, tmp_path):
    """Made-up documents of both versions, as JSON lines and as Parquet."""
    lines = ['{"user_id": "a", "recommended_products": ["p1", "p1"], "last_updated": "2026-01-01", "doc_seq": 1}',
             '{"user_id": "b", "recommended_routes": ["p2"], "last_updated": "2026-01-01", "doc_seq": 2}',
             '{"user_id": "c", "last_updated": "2026-01-01", "doc_seq": 3}']
    (tmp_path / "routes.json").write_text("\n".join(lines))
    found = read_json_documents(spark, str(tmp_path / "routes.json"), "route_docs")
    assert found.columns == schemas.ROUTE_DOCS.fieldNames()
    assert {r["user_id"]: r["recommended_products"] for r in found.collect()} == {"a": ["p1", "p1"], "b": ["p2"], "c": None}
    spark.createDataFrame([("r", "p")], "review_id string, object_id string").write.parquet(str(tmp_path / "review_docs.parquet"))
    assert read_table(spark, str(tmp_path), "review_docs").first()["product_id"] == "p"
