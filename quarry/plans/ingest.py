"""Ingest landed document collections into typed raw tables.

One table-driven normaliser serves the five collections: keep the first
landed row per key (by ``doc_seq``), parse ISO-8601 text into instants,
derive columns, rename lists, split off rows missing required fields into a
quarantine folder, and upsert the rest by key with the table's audit-column
rules.  Raw tables are partitioned by key-hash bucket, so an upsert rewrites
only the buckets its increment touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.times import instant, iso_instant, whole_seconds
from quarry.operators.dedupe import first_per_key
from quarry.plans.collections import iso_utc_sql, seconds_between_sql
from quarry.session import run_folder, warehouse_root
from quarry.sinks import tables
from quarry.sources import schemas
from quarry.sources.tables import read_table

RESOLVED_STATUSES = ("resolved", "closed")
OPEN_STATUSES = ("open", "in_progress")


def _sessions(docs: DataFrame, run_ts: Column, carry: tuple = ()) -> DataFrame:
    start, end = iso_instant("start_time"), iso_instant("end_time")
    return docs.select(
        "session_id", "user_id", start.alias("start_time"), end.alias("end_time"),
        whole_seconds(start, end).cast("int").alias("session_duration_seconds"),
        F.col("pages_visited").alias("route_points"), "device",
        F.col("actions").alias("driver_actions"),
        run_ts.alias("created_at"), run_ts.alias("updated_at"), *carry)


def _events(docs: DataFrame, run_ts: Column, carry: tuple = ()) -> DataFrame:
    return docs.select("event_id", iso_instant("timestamp").alias("timestamp"), "event_type",
                       "details", run_ts.alias("created_at"), run_ts.alias("updated_at"), *carry)


def messages_count(messages: Column) -> Column:
    return F.when(messages.isNull(), F.lit(0)).otherwise(F.size(messages)).cast("int")


def _tickets(docs: DataFrame, run_ts: Column, carry: tuple = ()) -> DataFrame:
    created, updated = iso_instant("created_at"), iso_instant("updated_at")
    resolution = F.when(F.col("status").isin(*RESOLVED_STATUSES),
                        whole_seconds(created, updated)).cast("int")
    return docs.select("ticket_id", "user_id", "status", "issue_type", "messages",
                       created.alias("created_at"), updated.alias("updated_at"),
                       resolution.alias("resolution_time_seconds"),
                       messages_count(F.col("messages")).alias("messages_count"), *carry)


def _routes(docs: DataFrame, run_ts: Column, carry: tuple = ()) -> DataFrame:
    return docs.select("user_id", F.col("recommended_products").alias("recommended_routes"),
                       iso_instant("last_updated").alias("last_updated"),
                       run_ts.alias("created_at"), run_ts.alias("updated_at"), *carry)


def _reviews(docs: DataFrame, run_ts: Column, carry: tuple = ()) -> DataFrame:
    return docs.select("review_id", "user_id", F.col("product_id").alias("object_id"),
                       "review_text", "rating", "moderation_status", "flags",
                       iso_instant("submitted_at").alias("submitted_at"),
                       run_ts.alias("created_at"), run_ts.alias("updated_at"), *carry)


@dataclass(frozen=True)
class Collection:
    """How one landed collection becomes a raw table."""
    source: str                       # landed table name
    table: str                        # raw table name
    key: str
    required: tuple[str, ...]         # raw columns that must be non-null
    schema: StructType                # raw table schema
    derive: Callable[..., DataFrame]  # (docs, run_ts, carry columns) -> typed rows
    keep: tuple[str, ...] = ()        # kept from the stored row on update
    stamp_on_update: tuple[str, ...] = ()  # set to the run time on update
    tracked: tuple[str, ...] = ()     # raw columns that marts depend on
    landed_required: tuple[str, ...] = field(default=())  # same fields, landed names


SESSIONS = Collection("session_docs", "delivery_sessions_raw", "session_id",
                      ("user_id", "start_time", "end_time"), schemas.SESSIONS_RAW, _sessions,
                      keep=("created_at",), tracked=("user_id", "start_time", "end_time"),
                      landed_required=("user_id", "start_time", "end_time"))
EVENTS = Collection("event_docs", "delivery_events_raw", "event_id",
                    ("timestamp", "event_type"), schemas.EVENTS_RAW, _events,
                    keep=("created_at",), tracked=("timestamp", "event_type"),
                    landed_required=("timestamp", "event_type"))
TICKETS = Collection("ticket_docs", "delivery_tickets_raw", "ticket_id",
                     ("user_id", "status", "issue_type", "created_at", "updated_at"),
                     schemas.TICKETS_RAW, _tickets, stamp_on_update=("updated_at",),
                     landed_required=("user_id", "status", "issue_type", "created_at", "updated_at"))
ROUTES = Collection("route_docs", "route_recommendations_raw", "user_id",
                    ("last_updated",), schemas.ROUTES_RAW, _routes,
                    keep=("created_at",), landed_required=("last_updated",))
REVIEWS = Collection("review_docs", "quality_checks_raw", "review_id",
                     ("user_id", "object_id", "submitted_at"), schemas.QUALITY_RAW, _reviews,
                     keep=("created_at",), landed_required=("user_id", "product_id", "submitted_at"))

COLLECTIONS = (SESSIONS, EVENTS, TICKETS, ROUTES, REVIEWS)
RAW_DATABASE = "raw"


def _ts(run_ts: datetime | None) -> Column:
    if run_ts is None:
        return F.current_timestamp()
    return instant(run_ts)


def required_ok(coll: Collection) -> Column:
    cond = F.lit(True)
    for c in coll.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def typed_rows(docs: DataFrame, coll: Collection, run_ts: datetime | None = None) -> DataFrame:
    """First landed row per key (by doc_seq), typed, with an ``_ok`` flag."""
    first = first_per_key(docs, [coll.key], "doc_seq")
    return coll.derive(first, _ts(run_ts)).withColumn("_ok", required_ok(coll))


def ingested(docs: DataFrame, coll: Collection, run_ts: datetime | None = None) -> DataFrame:
    """Rows the ingest writes: first per key, typed, required fields present."""
    return typed_rows(docs, coll, run_ts).where("_ok").drop("_ok")


def qualified(coll: Collection, database: str = RAW_DATABASE) -> str:
    return f"{database}.{coll.table}"


def ensure_raw_table(spark: SparkSession, coll: Collection, root: str, buckets: int,
                     database: str = RAW_DATABASE) -> str:
    name = qualified(coll, database)
    tables.ensure_bucketed_table(spark, name, f"{root}/{coll.table}", coll.schema, buckets)
    return name


def ingest(spark: SparkSession, docs: DataFrame, coll: Collection, root: str,
           run_ts: datetime | None = None, buckets: int = 64,
           database: str = RAW_DATABASE, log_changes: bool = False) -> dict:
    """Ingest one batch of landed documents into the raw table under ``root``.

    Creates the table if absent, writes nothing for an empty batch, appends
    rows missing required fields to ``root/_quarantine/<table>/<run>``, and
    upserts the rest.  With ``log_changes``, the run's changes go to a folder of their
    own below ``change_log(root, coll)``.  Returns counts of the run.
    """
    name = ensure_raw_table(spark, coll, root, buckets, database)
    if docs.isEmpty():
        return {"table": coll.table, "written": 0, "quarantined": 0}
    run_ts = run_ts or datetime.now(timezone.utc)
    typed = typed_rows(docs, coll, run_ts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = typed.where(~F.col("_ok")).drop("_ok")
        good = typed.where("_ok").drop("_ok")
        counts = typed.agg(F.count_if("_ok").alias("ok"), F.count_if(~F.col("_ok")).alias("bad")).first()
        if counts["bad"]:
            bad.write.mode("append").parquet(f"{root}/_quarantine/{coll.table}/run={uuid.uuid4().hex}")
        tables.upsert(spark, good, name, [coll.key], keep=coll.keep,
                      stamp_on_update={c: _ts(run_ts) for c in coll.stamp_on_update},
                      changes=f"{change_log(root, coll)}/batch={uuid.uuid4().hex}" if log_changes else None,
                      tracked=coll.tracked)
    finally:
        typed.unpersist()
    return {"table": coll.table, "written": counts["ok"], "quarantined": counts["bad"]}


def change_log(root: str, coll: Collection) -> str:
    """Folder of the changes that ingests have made to a raw table, one ``batch`` for each run."""
    return f"{root}/_changes/{coll.table}"


def raw_table(spark: SparkSession, coll: Collection, database: str = RAW_DATABASE) -> DataFrame:
    return tables.read_table(spark, qualified(coll, database)).drop(tables.BUCKET)


def sync_collections(spark: SparkSession, sf_dir: str, root: str,
                     run_ts: datetime | None = None, buckets: int = 64) -> list[dict]:
    """Create the raw schema, then ingest all five collections, one after another."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {RAW_DATABASE}")
    return [ingest(spark, read_table(spark, sf_dir, c.source), c, root, run_ts, buckets)
            for c in COLLECTIONS]


# ------------------------------------------------------------- entry points

# Run time used by the registered replay of one full read of each collection.
SYNC_RUN_TS = datetime(2026, 4, 1, 0, 0, 0)
# The two-run replays: run 1 takes documents landed before the split.
TWO_RUN_SPLIT = datetime(2026, 2, 15, 0, 0, 0)
TWO_RUN_R1 = datetime(2026, 2, 15, 0, 0, 0)
TWO_RUN_R2 = datetime(2026, 4, 1, 0, 0, 0)


def _ingest_one(spark: SparkSession, sf_dir: str, coll: Collection) -> DataFrame:
    root = run_folder(spark, "ingest")
    ingest(spark, read_table(spark, sf_dir, coll.source), coll, root, SYNC_RUN_TS, buckets=16)
    return raw_table(spark, coll).select(*coll.schema.fieldNames())


def ingest_delivery_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ingest_one(spark, sf_dir, SESSIONS)


def ingest_delivery_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ingest_one(spark, sf_dir, EVENTS)


def ingest_delivery_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ingest_one(spark, sf_dir, TICKETS)


def ingest_route_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ingest_one(spark, sf_dir, ROUTES)


def ingest_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ingest_one(spark, sf_dir, REVIEWS)


def _two_runs(spark: SparkSession, sf_dir: str, coll: Collection) -> DataFrame:
    root = run_folder(spark, "two_runs")
    docs = read_table(spark, sf_dir, coll.source)
    split = instant(TWO_RUN_SPLIT)
    ingest(spark, docs.where(F.col("landed_at") < split), coll, root, TWO_RUN_R1, buckets=16)
    ingest(spark, docs.where(F.col("landed_at") >= split), coll, root, TWO_RUN_R2, buckets=16)
    return raw_table(spark, coll).select(*coll.schema.fieldNames())


def sessions_two_run_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _two_runs(spark, sf_dir, SESSIONS)


def tickets_two_run_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _two_runs(spark, sf_dir, TICKETS)


def sync_all_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly sync entry point; returns rows per raw table after the run."""
    root = f"{warehouse_root(spark)}/raw"
    sync_collections(spark, sf_dir, root, datetime.now(timezone.utc), buckets=16)
    counts = [raw_table(spark, c).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(c.table).alias("table_name"), "rows") for c in COLLECTIONS]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------- independent SQL (DuckDB)
# One full read of each collection into an empty table at SYNC_RUN_TS.

_RUN = f"TIMESTAMP '{SYNC_RUN_TS.isoformat(sep=' ')}'"


def _first_rows_sql(table: str, key: str, columns: str, required: str) -> str:
    return f"""
SELECT * FROM (
  SELECT {columns}
  FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY doc_seq) = 1)
WHERE {required}"""


_START, _END = iso_utc_sql("start_time"), iso_utc_sql("end_time")
_CREATED, _UPDATED = iso_utc_sql("created_at"), iso_utc_sql("updated_at")

INGEST_DELIVERY_SESSIONS_SQL = _first_rows_sql(
    "session_docs", "session_id",
    f"""session_id, user_id, {_START} AS start_time, {_END} AS end_time,
    CAST({seconds_between_sql(_START, _END)} AS INTEGER) AS session_duration_seconds,
    pages_visited AS route_points, device, actions AS driver_actions,
    {_RUN} AS created_at, {_RUN} AS updated_at""",
    "user_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL")

INGEST_DELIVERY_EVENTS_SQL = _first_rows_sql(
    "event_docs", "event_id",
    f"""event_id, {iso_utc_sql('timestamp')} AS timestamp, event_type, details,
    {_RUN} AS created_at, {_RUN} AS updated_at""",
    "timestamp IS NOT NULL AND event_type IS NOT NULL")

INGEST_DELIVERY_TICKETS_SQL = _first_rows_sql(
    "ticket_docs", "ticket_id",
    f"""ticket_id, user_id, status, issue_type, messages, {_CREATED} AS created_at,
    {_UPDATED} AS updated_at,
    CAST(CASE WHEN status IN ('resolved', 'closed') THEN {seconds_between_sql(_CREATED, _UPDATED)} END
         AS INTEGER) AS resolution_time_seconds,
    CAST(coalesce(len(messages), 0) AS INTEGER) AS messages_count""",
    "user_id IS NOT NULL AND status IS NOT NULL AND issue_type IS NOT NULL "
    "AND created_at IS NOT NULL AND updated_at IS NOT NULL")

INGEST_ROUTE_RECOMMENDATIONS_SQL = _first_rows_sql(
    "route_docs", "user_id",
    f"""user_id, recommended_products AS recommended_routes,
    {iso_utc_sql('last_updated')} AS last_updated, {_RUN} AS created_at, {_RUN} AS updated_at""",
    "last_updated IS NOT NULL")

INGEST_QUALITY_CHECKS_SQL = _first_rows_sql(
    "review_docs", "review_id",
    f"""review_id, user_id, product_id AS object_id, review_text, rating, moderation_status, flags,
    {iso_utc_sql('submitted_at')} AS submitted_at, {_RUN} AS created_at, {_RUN} AS updated_at""",
    "user_id IS NOT NULL AND object_id IS NOT NULL AND submitted_at IS NOT NULL")


# Two successive runs split at TWO_RUN_SPLIT by landing time; run 2 upserts.
_SPLIT = f"TIMESTAMP '{TWO_RUN_SPLIT.isoformat(sep=' ')}'"
_R1 = f"TIMESTAMP '{TWO_RUN_R1.isoformat(sep=' ')}'"
_R2 = f"TIMESTAMP '{TWO_RUN_R2.isoformat(sep=' ')}'"


def _run_rows_sql(table: str, key: str, columns: str, required: str, first_run: bool) -> str:
    side = "<" if first_run else ">="
    return f"""
SELECT * FROM (
  SELECT {columns}
  FROM {table} WHERE landed_at {side} {_SPLIT}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY doc_seq) = 1)
WHERE {required}"""


_SESSION_COLUMNS = f"""session_id, user_id, {_START} AS start_time, {_END} AS end_time,
    CAST({seconds_between_sql(_START, _END)} AS INTEGER) AS session_duration_seconds,
    pages_visited AS route_points, device, actions AS driver_actions"""
_SESSION_REQUIRED = "user_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL"

SESSIONS_TWO_RUN_UPSERT_SQL = f"""
WITH r1 AS ({_run_rows_sql("session_docs", "session_id", _SESSION_COLUMNS, _SESSION_REQUIRED, True)}),
r2 AS ({_run_rows_sql("session_docs", "session_id", _SESSION_COLUMNS, _SESSION_REQUIRED, False)})
SELECT coalesce(r2.session_id, r1.session_id) AS session_id,
       CASE WHEN r2.session_id IS NOT NULL THEN r2.user_id ELSE r1.user_id END AS user_id,
       CASE WHEN r2.session_id IS NOT NULL THEN r2.start_time ELSE r1.start_time END AS start_time,
       CASE WHEN r2.session_id IS NOT NULL THEN r2.end_time ELSE r1.end_time END AS end_time,
       CASE WHEN r2.session_id IS NOT NULL THEN r2.session_duration_seconds
            ELSE r1.session_duration_seconds END AS session_duration_seconds,
       CASE WHEN r2.session_id IS NOT NULL THEN r2.route_points ELSE r1.route_points END AS route_points,
       CASE WHEN r2.session_id IS NOT NULL THEN r2.device ELSE r1.device END AS device,
       CASE WHEN r2.session_id IS NOT NULL THEN r2.driver_actions ELSE r1.driver_actions END AS driver_actions,
       CASE WHEN r1.session_id IS NOT NULL THEN {_R1} ELSE {_R2} END AS created_at,
       CASE WHEN r2.session_id IS NOT NULL THEN {_R2} ELSE {_R1} END AS updated_at
FROM r1 FULL OUTER JOIN r2 ON r1.session_id = r2.session_id"""

_TICKET_COLUMNS = f"""ticket_id, user_id, status, issue_type, messages, {_CREATED} AS created_at,
    {_UPDATED} AS updated_at,
    CAST(CASE WHEN status IN ('resolved', 'closed') THEN {seconds_between_sql(_CREATED, _UPDATED)} END
         AS INTEGER) AS resolution_time_seconds,
    CAST(coalesce(len(messages), 0) AS INTEGER) AS messages_count"""
_TICKET_REQUIRED = ("user_id IS NOT NULL AND status IS NOT NULL AND issue_type IS NOT NULL "
                    "AND created_at IS NOT NULL AND updated_at IS NOT NULL")

TICKETS_TWO_RUN_UPSERT_SQL = f"""
WITH r1 AS ({_run_rows_sql("ticket_docs", "ticket_id", _TICKET_COLUMNS, _TICKET_REQUIRED, True)}),
r2 AS ({_run_rows_sql("ticket_docs", "ticket_id", _TICKET_COLUMNS, _TICKET_REQUIRED, False)})
SELECT coalesce(r2.ticket_id, r1.ticket_id) AS ticket_id,
       CASE WHEN r2.ticket_id IS NOT NULL THEN r2.user_id ELSE r1.user_id END AS user_id,
       CASE WHEN r2.ticket_id IS NOT NULL THEN r2.status ELSE r1.status END AS status,
       CASE WHEN r2.ticket_id IS NOT NULL THEN r2.issue_type ELSE r1.issue_type END AS issue_type,
       CASE WHEN r2.ticket_id IS NOT NULL THEN r2.messages ELSE r1.messages END AS messages,
       CASE WHEN r2.ticket_id IS NOT NULL THEN r2.created_at ELSE r1.created_at END AS created_at,
       CASE WHEN r2.ticket_id IS NOT NULL AND r1.ticket_id IS NOT NULL THEN {_R2}
            WHEN r2.ticket_id IS NOT NULL THEN r2.updated_at ELSE r1.updated_at END AS updated_at,
       CASE WHEN r2.ticket_id IS NOT NULL THEN r2.resolution_time_seconds
            ELSE r1.resolution_time_seconds END AS resolution_time_seconds,
       CASE WHEN r2.ticket_id IS NOT NULL THEN r2.messages_count ELSE r1.messages_count END AS messages_count
FROM r1 FULL OUTER JOIN r2 ON r1.ticket_id = r2.ticket_id"""
