"""Landed collections as the raw tables hold them, for reports and marts.

Reports read the landed documents directly and apply the ingest rules (first
landed row per key by ``doc_seq``, ISO text parsed to instants, rows missing
required fields dropped).  Each helper keeps only the columns a report needs
*before* the per-key shuffle, so the dedupe moves a few columns instead of
whole documents.  Jobs for one date first narrow a collection to the keys
landed on that date (``landed_on``), so the dedupe covers one day, not the
whole history.  The module ends with the same rules as DuckDB SQL fragments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.times import iso_instant, whole_seconds
from quarry.operators.dedupe import first_per_key

BAD_EVENT_TYPES = ("error", "failed", "delayed")
RESOLVED_STATUSES = ("resolved", "closed")
OPEN_STATUSES = ("open", "in_progress")


def _first(docs: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    cols = list(dict.fromkeys([key, *columns, "doc_seq"]))
    return first_per_key(docs.select(*cols), [key], "doc_seq")


def landed_on(docs: DataFrame, key: str, time_col: str, day) -> DataFrame:
    """Landings of the keys that have at least one landing whose ``time_col``
    falls on UTC date ``day``.

    A key whose first landing is dated ``day`` is always among them, so
    deduplicating these rows and then filtering on the date gives the same
    answer as deduplicating the whole collection, while a daily run shuffles
    about one day of landings instead of the whole history.  The semi-join
    side is small and selective, so Spark can pre-filter the scan with a
    runtime bloom filter or broadcast it.
    """
    keys = docs.where(F.to_date(iso_instant(time_col)) == F.lit(day)).select(key).distinct()
    return docs.join(keys, key, "left_semi")


def sessions(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Ingested sessions: session_id, user_id, start_time, end_time (instants),
    duration (whole seconds), start_date, start_hour (UTC), plus ``extra``
    landed columns."""
    first = _first(docs, "session_id", ["user_id", "start_time", "end_time", *extra])
    start, end = iso_instant("start_time"), iso_instant("end_time")
    typed = first.select("session_id", "user_id", start.alias("start_time"),
                         end.alias("end_time"), *extra)
    typed = typed.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull()
                        & F.col("end_time").isNotNull())
    return typed.select(
        "*",
        whole_seconds("start_time", "end_time").alias("duration"),
        F.to_date("start_time").alias("start_date"),
        F.hour("start_time").alias("start_hour"))


def events(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Ingested events: event_id, ts (instant), event_type, event_date, plus ``extra``."""
    first = _first(docs, "event_id", ["timestamp", "event_type", *extra])
    typed = first.select("event_id", iso_instant("timestamp").alias("ts"), "event_type", *extra)
    typed = typed.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    return typed.withColumn("event_date", F.to_date("ts"))


def is_bad_event(event_type: str = "event_type"):
    return F.col(event_type).isin(*BAD_EVENT_TYPES)


def said_again(messages: str = "messages"):
    """Messages sent by exactly 'user' whose text contains 'again' in any case."""
    return F.filter(messages, lambda m: (m["sender"] == "user") & m["message"].ilike("%again%"))


def tickets(docs: DataFrame, extra: Sequence[str] = (),
            required: Sequence[str] = ("user_id", "status", "issue_type",
                                       "created_at", "updated_at")) -> DataFrame:
    """Ingested tickets with created_at / updated_at instants,
    resolution_seconds, messages_count, again_messages and reopened.

    Messages are counted before the dedupe, so their texts are not moved."""
    counted = docs.withColumns({
        "messages_count": F.coalesce(F.size("messages"), F.lit(0)).cast("int"),
        "again_messages": F.coalesce(F.size(said_again()), F.lit(0)).cast("int")})
    first = _first(counted, "ticket_id", ["user_id", "status", "issue_type", "messages_count", "again_messages",
                                          "created_at", "updated_at", *extra])
    created, updated = iso_instant("created_at"), iso_instant("updated_at")
    typed = first.select("ticket_id", "user_id", "status", "issue_type", "messages_count", "again_messages",
                         created.alias("created_at"), updated.alias("updated_at"), *extra)
    for c in required:
        typed = typed.where(F.col(c).isNotNull())
    return typed.select(
        "*",
        F.when(F.col("status").isin(*RESOLVED_STATUSES),
               whole_seconds("created_at", "updated_at")).alias("resolution_seconds"),
        ((F.col("status") == "closed") & (F.col("again_messages") > 0)).alias("reopened"))


def routes(docs: DataFrame) -> DataFrame:
    """Ingested recommendations: user_id, products (list as landed), last_updated."""
    first = _first(docs, "user_id", ["recommended_products", "last_updated"])
    typed = first.select("user_id", F.col("recommended_products").alias("products"),
                         iso_instant("last_updated").alias("last_updated"))
    return typed.where(F.col("last_updated").isNotNull())


def reviews(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Ingested reviews: review_id, user_id, object_id, submitted_at, plus ``extra``."""
    first = _first(docs, "review_id", ["user_id", "product_id", "submitted_at", *extra])
    typed = first.select("review_id", "user_id", F.col("product_id").alias("object_id"),
                         iso_instant("submitted_at").alias("submitted_at"), *extra)
    return typed.where(F.col("user_id").isNotNull() & F.col("object_id").isNotNull()
                       & F.col("submitted_at").isNotNull())


# ---------------------------------------------- independent SQL (DuckDB)
# The same ingest rules in plain SQL over the landed tables registered as
# views under their own names; the report modules build their independent
# queries on these common table expressions.

def iso_utc_sql(col: str) -> str:
    """DuckDB: ISO-8601 text to a UTC timestamp (no offset means UTC)."""
    return (f"(CAST(CASE WHEN regexp_matches({col}, '(Z|[+-]\\d\\d:\\d\\d)$') THEN {col} "
            f"ELSE {col} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC')")


def round_half_away_sql(num: str, den: str) -> str:
    """DuckDB: integer count of hundredths in num/den, rounded half away from zero."""
    return f"(sign({num}) * ((200 * abs({num}) + ({den})) // (2 * ({den}))))"


def seconds_between_sql(start: str, end: str) -> str:
    """DuckDB: whole seconds from start to end, fractions truncated toward zero."""
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


def cents_sql(units: str) -> str:
    return f"CAST(CAST({units} AS DECIMAL(18,2)) / 100 AS DECIMAL(12,2))"


INGESTED_SESSIONS_SQL = f"""
sessions AS (
  SELECT session_id, user_id, pages_visited, actions, device,
         {iso_utc_sql('start_time')} AS start_time, {iso_utc_sql('end_time')} AS end_time
  FROM session_docs
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY doc_seq) = 1),
s AS (
  SELECT *, CAST(start_time AS DATE) AS start_date, hour(start_time) AS start_hour,
         {seconds_between_sql('start_time', 'end_time')} AS duration
  FROM sessions
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL)"""

INGESTED_EVENTS_SQL = f"""
events AS (
  SELECT event_id, {iso_utc_sql('timestamp')} AS ts, event_type, details
  FROM event_docs
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY doc_seq) = 1),
e AS (
  SELECT *, CAST(ts AS DATE) AS event_date,
         event_type IN ('error', 'failed', 'delayed') AS bad
  FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL)"""

INGESTED_TICKETS_SQL = f"""
tickets AS (
  SELECT ticket_id, user_id, status, issue_type, messages,
         {iso_utc_sql('created_at')} AS created_at, {iso_utc_sql('updated_at')} AS updated_at
  FROM ticket_docs
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY doc_seq) = 1),
t AS (
  SELECT *,
    CASE WHEN status IN ('resolved', 'closed')
         THEN {seconds_between_sql('created_at', 'updated_at')} END AS resolution_seconds,
    coalesce(len(messages), 0) AS messages_count,
    coalesce(len(list_filter(messages, lambda m: m.sender = 'user'
                              AND lower(m.message) LIKE '%again%')), 0) AS again_messages
  FROM tickets
  WHERE user_id IS NOT NULL AND status IS NOT NULL AND issue_type IS NOT NULL
    AND created_at IS NOT NULL AND updated_at IS NOT NULL)"""

INGESTED_ROUTES_SQL = f"""
routes AS (
  SELECT user_id, recommended_products AS products, {iso_utc_sql('last_updated')} AS last_updated
  FROM route_docs
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY doc_seq) = 1),
r AS (SELECT * FROM routes WHERE last_updated IS NOT NULL)"""

INGESTED_REVIEWS_SQL = f"""
reviews AS (
  SELECT review_id, user_id, product_id AS object_id, review_text, rating, moderation_status,
         flags, {iso_utc_sql('submitted_at')} AS submitted_at
  FROM review_docs
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY doc_seq) = 1),
v AS (SELECT * FROM reviews
      WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND submitted_at IS NOT NULL)"""
