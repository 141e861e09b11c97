"""Data-quality reports over the landed document collections.

- ``collection_quality_report``: size, key repetition, re-deliveries and
  missing required fields per collection;
- ``ingest_reconcile``: what the batch ingest keeps, writes and quarantines;
- ``session_docs_validation``: the quarantine listing of session documents
  with the first failing check, the failing documents written unchanged;
- ``document_landing_latency``: how late documents land after their own time.

Rows sharing a ``doc_seq`` are exact copies, so every count that must ignore
re-deliveries first collapses rows by (key, doc_seq); the second-level
aggregation then runs over already-reduced rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import iso_instant, whole_seconds
from quarry.plans import ingest
from quarry.plans.collections import iso_utc_sql, seconds_between_sql
from quarry.session import run_folder
from quarry.sources.tables import read_table


def _count() -> Column:
    return F.count(F.lit(1))


def _any_null(columns) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def collection_quality(docs: DataFrame, table_name: str, key: str, required) -> DataFrame:
    """One labelled row: rows, distinct keys, repeated keys, re-deliveries, missing fields."""
    per_doc = docs.groupBy(key, "doc_seq").agg(
        _count().alias("copies"),
        F.count_if(_any_null(required)).alias("missing"))
    per_key = per_doc.groupBy(key).agg(
        F.sum("copies").alias("rows"), _count().alias("docs"), F.sum("missing").alias("missing"))
    agg = per_key.agg(
        F.sum("rows").alias("rows"), _count().alias("distinct_keys"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.sum("docs").alias("docs"), F.sum("missing").alias("missing_required"))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_keys").cast("long"),
        F.col("repeated_keys").cast("long"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("docs", F.lit(0))).cast("long").alias("redelivered_rows"),
        F.coalesce("missing_required", F.lit(0)).cast("long").alias("missing_required"))


def reconcile(docs: DataFrame, c: ingest.Collection) -> DataFrame:
    """Source rows, distinct keys, rows the ingest writes and rows it quarantines.

    Uses the ingest's own typing and required-field rule, so unparseable
    times count as quarantined exactly as the ingest treats them.
    """
    zero = F.lit(0).cast("long")
    source = docs.agg(_count().alias("source_rows")).select(
        "source_rows", zero.alias("distinct_keys"), zero.alias("written_rows"),
        zero.alias("quarantined_rows"))
    typed = ingest.typed_rows(docs, c).agg(
        _count().alias("distinct_keys"),
        F.count_if("_ok").alias("written_rows"),
        F.count_if(~F.col("_ok")).alias("quarantined_rows")).select(
        zero.alias("source_rows"), "distinct_keys", "written_rows", "quarantined_rows")
    # Two one-row aggregates stacked and summed into one labelled row.
    both = source.unionByName(typed).agg(*[F.sum(x).cast("long").alias(x) for x in (
        "source_rows", "distinct_keys", "written_rows", "quarantined_rows")])
    return both.select(F.lit(c.source).alias("table_name"), "source_rows", "distinct_keys",
                       "written_rows", "quarantined_rows")


def session_failures(docs: DataFrame) -> DataFrame:
    """Each distinct session document that fails a check, with the first failing reason."""
    start, end = iso_instant("start_time"), iso_instant("end_time")
    reason = (F.when(F.col("user_id").isNull(), "missing_user")
              .when(start.isNull(), "missing_start")
              .when(end.isNull(), "missing_end")
              .when(end < start, "end_before_start"))
    docs = docs.dropDuplicates(["doc_seq"])
    return docs.withColumn("reason", reason).where(F.col("reason").isNotNull())


# Own time of each landed collection, the instant the document describes.
OWN_TIME = {"session_docs": "start_time", "event_docs": "timestamp", "ticket_docs": "updated_at",
            "route_docs": "last_updated", "review_docs": "submitted_at"}
DAY_SECONDS = 86400


def landing_latency(docs: DataFrame, table_name: str, own_time: str) -> DataFrame:
    """Per landing date: distinct documents, late ones (> 1 day) and the largest latency."""
    rows = docs.select("doc_seq", "landed_at",
                       whole_seconds(iso_instant(own_time), F.col("landed_at")).alias("latency"))
    rows = rows.where(F.col("latency").isNotNull())
    # Copies share doc_seq and landed_at: collapse them before counting.
    per_doc = rows.groupBy(F.to_date("landed_at").alias("landing_date"), "doc_seq").agg(
        F.max("latency").alias("latency"))
    return per_doc.groupBy("landing_date").agg(
        _count().alias("documents"),
        F.count_if(F.col("latency") > DAY_SECONDS).alias("late"),
        F.max("latency").cast("long").alias("max_latency_seconds"),
    ).select(F.lit(table_name).alias("table_name"), "landing_date", "documents", "late",
             "max_latency_seconds")


# ------------------------------------------------------------- entry points

def collection_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    frames = [collection_quality(read_table(spark, sf_dir, c.source), c.source, c.key,
                                 c.landed_required)
              for c in ingest.COLLECTIONS]
    return _union(frames)


def ingest_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _union([reconcile(read_table(spark, sf_dir, c.source), c) for c in ingest.COLLECTIONS])


def session_docs_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write failing session documents unchanged to a quarantine folder; list them."""
    docs = read_table(spark, sf_dir, "session_docs")
    out = run_folder(spark, "session_quarantine")
    session_failures(docs).select(*docs.columns).write.parquet(out)
    return session_failures(spark.read.schema(docs.schema).parquet(out)).select("doc_seq", "session_id", "reason")


def document_landing_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _union([landing_latency(read_table(spark, sf_dir, name), name, own)
                   for name, own in OWN_TIME.items()])


# ---------------------------------------------- independent SQL (DuckDB)

def _quality_sql(table: str, key: str, required) -> str:
    missing = " OR ".join(f"{c} IS NULL" for c in required)
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows, count(DISTINCT {key}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(DISTINCT doc_seq) AS redelivered_rows,
  count(*) FILTER (WHERE {missing}) AS missing_required
FROM {table}"""


COLLECTION_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _quality_sql(c.source, c.key, c.landed_required) for c in ingest.COLLECTIONS)


def _reconcile_sql(table: str, key: str, required_text, required_time) -> str:
    checks = [f"{c} IS NULL" for c in required_text] + [
        f"{iso} IS NULL" for iso in (iso_utc_sql(c) for c in required_time)]
    bad = " OR ".join(checks)
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS source_rows,
       count(*) AS distinct_keys, count(*) FILTER (WHERE NOT ({bad})) AS written_rows,
       count(*) FILTER (WHERE {bad}) AS quarantined_rows
FROM (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY doc_seq) = 1)"""


_TIME_FIELDS = {"start_time", "end_time", "timestamp", "created_at", "updated_at", "last_updated",
                "submitted_at"}

INGEST_RECONCILE_SQL = "\nUNION ALL\n".join(
    _reconcile_sql(c.source, c.key, [x for x in c.landed_required if x not in _TIME_FIELDS],
                   [x for x in c.landed_required if x in _TIME_FIELDS])
    for c in ingest.COLLECTIONS)


def _latency_sql(table: str, own: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(landed_at AS DATE) AS landing_date, count(*) AS documents,
       count(*) FILTER (WHERE latency > 86400) AS late, max(latency) AS max_latency_seconds
FROM (SELECT DISTINCT doc_seq, landed_at,
             {seconds_between_sql(iso_utc_sql(own), 'landed_at')} AS latency
      FROM {table} WHERE {iso_utc_sql(own)} IS NOT NULL)
GROUP BY ALL"""


DOCUMENT_LANDING_LATENCY_SQL = "\nUNION ALL\n".join(
    _latency_sql(t, own) for t, own in OWN_TIME.items())

SESSION_DOCS_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT ON (doc_seq) doc_seq, session_id, user_id,
                  {iso_utc_sql('start_time')} AS s, {iso_utc_sql('end_time')} AS e
           FROM session_docs)
SELECT doc_seq, session_id,
       CASE WHEN user_id IS NULL THEN 'missing_user' WHEN s IS NULL THEN 'missing_start'
            WHEN e IS NULL THEN 'missing_end' WHEN e < s THEN 'end_before_start' END AS reason
FROM d
WHERE user_id IS NULL OR s IS NULL OR e IS NULL OR e < s"""
