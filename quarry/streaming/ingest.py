"""Structured Streaming ingest of landed collections and sensor readings.

Every query reads its source folder as a file stream, keeps its progress in
a checkpoint folder (restarting with the same folder resumes after the last
committed micro-batch), and writes with ``foreachBatch`` sinks that are
idempotent, so a batch replayed after a failure changes nothing twice:

- **Upserts** keep the landed ``doc_seq`` in the target as a version: a
  batch's row replaces the stored one only when its ``doc_seq`` is higher,
  so re-deliveries and replays are no-ops and a split of the input into
  batches of any size gives the same final table.  Only the key-hash
  buckets a batch touches are read and rewritten.
- **De-duplication** appends a batch's first rows per key minus the keys
  already in the output (anti-join on the touched buckets).
- **Bad events per day** keep each event's current version in a table
  bucketed by event id; a batch rewrites the touched buckets, each changed
  row remembering the version it replaced and the batch id.  The batch's
  count deltas are derived from those rows and written under the batch id
  (overwrite), so a replayed batch - whether or not its first attempt got
  as far as the version table - rewrites the same deltas instead of adding
  them again.  Totals are refreshed only for the dates a batch touched.
- **Sensor daily means** are a native streaming aggregation in update mode;
  each batch upserts the changed (room, day) aggregates.

One writer at a time per target: Spark refuses a second active query on the same
checkpoint, and an upsert stream holds its table's lease under the name of its
checkpoint, so a stream with another checkpoint is refused too.
"""

from __future__ import annotations

import dataclasses
import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from quarry.functions.times import instant, iso_instant, local_minute_date
from quarry.operators.dedupe import first_per_key, last_per_key
from quarry.plans import collections as coll
from quarry.plans import ingest
from quarry.plans.sensor import indoor
from quarry.session import apply_session_settings, checkpoint_root, run_folder
from quarry.sinks import tables
from quarry.sinks.leases import LeaseHeld, TableLease
from quarry.sources import schemas
from quarry.sources.tables import landed_names

VERSION = "doc_seq"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, name: str,
                files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream of landed table ``name`` with its declared schema: the files or folders of
    part files in ``folder`` named ``name.<fmt>`` or ``name<suffix>.<fmt>`` (later
    landings), picked up as they arrive.  ``fmt`` is ``parquet`` or ``json``
    (JSON lines, one document per line, as a document store exports them)."""
    apply_session_settings(spark)
    reader = spark.readStream.schema(schemas.both_versions(name)).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return landed_names(reader.load(f"{folder}/{name}*.{fmt}"), name)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True, **writer_options):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    for k, v in writer_options.items():
        writer = writer.outputMode(v) if k == "output_mode" else writer.option(k, v)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ upserts

def stream_table_schema(c: ingest.Collection) -> StructType:
    return StructType(list(c.schema.fields) + [StructField(VERSION, LongType())])


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, c: ingest.Collection,
                 name: str, root: str, lease: TableLease | None = None) -> None:
    """Apply one micro-batch: quarantine incomplete rows, upsert the latest complete
    row per key with ``doc_seq`` as the version."""
    run_ts = _now()
    ts = instant(run_ts)
    typed = c.derive(batch, ts, (VERSION,)).withColumn("_ok", ingest.required_ok(c))
    bad = typed.where(~F.col("_ok")).drop("_ok")
    # Overwriting the batch's own folder keeps a replayed batch from doubling it.
    bad.write.mode("overwrite").parquet(f"{root}/_quarantine/{c.table}/batch={batch_id}")
    good = last_per_key(typed.where("_ok").drop("_ok"), [c.key], VERSION)
    tables.upsert(spark, good, name, [c.key], keep=c.keep,
                  stamp_on_update={x: ts for x in c.stamp_on_update},
                  version=VERSION, guard=lease.check if lease else None)


def start_upsert_stream(spark: SparkSession, stream: DataFrame, c: ingest.Collection,
                        name: str, root: str, checkpoint: str, buckets: int = 16,
                        once: bool = True, lease: TableLease | None = None):
    """Create the target if absent and run the upsert stream (to the end of the
    available input when ``once``).

    The stream takes the table's lease first and renews it with every batch; ``LeaseHeld`` is
    raised if another writer has it.  A ``lease`` passed in stays taken after the run.
    """
    own = lease or TableLease(stream.sparkSession, f"{root}/{c.table}", checkpoint)
    own.take()
    tables.ensure_bucketed_table(spark, name, f"{root}/{c.table}", stream_table_schema(c), buckets)

    def handler(batch: DataFrame, batch_id: int) -> None:
        own.take()
        upsert_batch(batch.sparkSession, batch, batch_id, c, name, root, own)

    query = _run(stream, handler, checkpoint, once)
    if once and lease is None:
        own.release()
    return query


# -------------------------------------------------------------- de-duplicate

DEDUPE_SCHEMA = StructType([
    StructField("event_id", schemas.STR), StructField("doc_seq", LongType()),
    StructField("event_time", schemas.EVENTS_RAW["timestamp"].dataType),
    StructField("event_type", schemas.STR), StructField("path", schemas.STR)])


def dedupe_batch(spark: SparkSession, batch: DataFrame, name: str) -> None:
    first = first_per_key(batch.select("event_id", "doc_seq", "timestamp", "event_type",
                                       F.col("details.path").alias("path")), ["event_id"], "doc_seq")
    rows = tables.with_bucket(first.select(
        "event_id", "doc_seq", iso_instant("timestamp").alias("event_time"), "event_type", "path"),
        ["event_id"], tables.bucket_count(spark, name))
    touched = [r[0] for r in rows.select(tables.BUCKET).distinct().collect()]
    seen = tables.read_table(spark, name).where(F.col(tables.BUCKET).isin(touched)).select("event_id", tables.BUCKET)
    fresh = rows.join(seen, ["event_id", tables.BUCKET], "left_anti").select(*spark.table(name).columns)
    tables.balanced(fresh, [tables.BUCKET]).write.insertInto(name)


def start_dedupe_stream(spark: SparkSession, stream: DataFrame, name: str, path: str,
                        checkpoint: str, buckets: int = 16, once: bool = True):
    tables.ensure_bucketed_table(spark, name, path, DEDUPE_SCHEMA, buckets)

    def handler(batch: DataFrame, batch_id: int) -> None:
        dedupe_batch(batch.sparkSession, batch, name)

    return _run(stream, handler, checkpoint, once)


# ---------------------------------------------------------- bad events daily

EVENT_VERSIONS_SCHEMA = StructType([
    StructField("event_id", schemas.STR), StructField("doc_seq", LongType()),
    StructField("event_date", DateType()), StructField("bad", LongType()),
    StructField("replaced", BooleanType()), StructField("prev_date", DateType()),
    StructField("prev_bad", LongType()), StructField("last_batch", LongType())])


def _apply_versions(stored: DataFrame, latest: DataFrame, batch_id: int) -> DataFrame:
    """New content of the touched buckets of the version table.

    A batch's row wins when its doc_seq is higher than the stored one; the
    row then records the version it replaced and the batch id.  A row that
    already carries this batch id was written by an earlier attempt of the
    same batch and is kept as it is, so a replay recomputes the same deltas.
    """
    s, n = stored.alias("s"), latest.alias("n")
    joined = s.join(n, (F.col("s.event_id") == F.col("n.event_id"))
                    & (F.col(f"s.{tables.BUCKET}") == F.col(f"n.{tables.BUCKET}")), "full_outer")
    seen = F.col("s.event_id").isNotNull()
    redo = seen & (F.col("s.last_batch") == F.lit(batch_id))
    apply = (F.col("n.event_id").isNotNull() & ~F.coalesce(redo, F.lit(False))
             & (~seen | (F.col("n.doc_seq") > F.col("s.doc_seq"))))

    def pick(new, old):
        return F.when(apply, new).otherwise(old)

    return joined.select(
        F.coalesce("s.event_id", "n.event_id").alias("event_id"),
        pick(F.col("n.doc_seq"), F.col("s.doc_seq")).alias("doc_seq"),
        pick(F.col("n.event_date"), F.col("s.event_date")).alias("event_date"),
        pick(F.col("n.bad"), F.col("s.bad")).alias("bad"),
        pick(seen, F.col("s.replaced")).alias("replaced"),
        pick(F.col("s.event_date"), F.col("s.prev_date")).alias("prev_date"),
        pick(F.col("s.bad"), F.col("s.prev_bad")).alias("prev_bad"),
        pick(F.lit(batch_id).cast("long"), F.col("s.last_batch")).alias("last_batch"),
        F.coalesce("s.bucket", "n.bucket").alias(tables.BUCKET))


def _batch_deltas(versions: DataFrame, batch_id: int) -> DataFrame:
    """Per date: change of event and bad-event counts made by batch ``batch_id``."""
    changed = versions.where(F.col("last_batch") == F.lit(batch_id))
    plus = changed.select("event_date", F.lit(1).cast("long").alias("d_events"),
                          F.col("bad").alias("d_bad"))
    minus = changed.where("replaced").select(F.col("prev_date").alias("event_date"),
                                             F.lit(-1).cast("long").alias("d_events"),
                                             (-F.col("prev_bad")).alias("d_bad"))
    return (plus.unionByName(minus).where(F.col("event_date").isNotNull())
            .groupBy("event_date").agg(F.sum("d_events").alias("d_events"),
                                       F.sum("d_bad").alias("d_bad")))


def bad_events_batch(spark: SparkSession, batch: DataFrame, batch_id: int, name: str,
                     root: str) -> None:
    """Apply one micro-batch of event landings to the version table, write the
    batch's count deltas, then refresh the totals of the dates it touched."""
    latest = last_per_key(batch.select(
        "event_id", "doc_seq",
        F.to_date(iso_instant("timestamp")).alias("event_date"),
        F.coalesce(coll.is_bad_event(), F.lit(False)).cast("long").alias("bad")),
        ["event_id"], "doc_seq")
    latest = tables.with_bucket(latest, ["event_id"], tables.bucket_count(spark, name))
    touched = [r[0] for r in latest.select(tables.BUCKET).distinct().collect()]
    if not touched:
        return
    stored = tables.read_table(spark, name).where(F.col(tables.BUCKET).isin(touched))
    # The merged buckets are read back from a copy, never from the files the overwrite replaces.
    with tables.staged(_apply_versions(stored, latest, batch_id)) as merged:
        tables.overwrite_partitions(spark, tables.balanced(merged, [tables.BUCKET]), name)
        # By date first: a batch reads earlier changes of its own dates only.
        (_batch_deltas(merged, batch_id).withColumn("day", F.col("event_date")).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch")
         .parquet(f"{root}/deltas"))
        dates = [r[0] for r in _batch_deltas(merged, batch_id).select("event_date").collect()]
    if not dates:
        return
    totals = (spark.read.parquet(f"{root}/deltas").where(F.col("day").isin(dates))
              .groupBy("event_date").agg(F.sum("d_bad").alias("bad_events"),
                                         F.sum("d_events").alias("events")))
    (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(f"{root}/daily"))


def start_bad_events_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                            name: str = "event_versions", buckets: int = 16, once: bool = True):
    """Maintain bad-event counts per day under ``root/daily``; event versions
    live in table ``name`` (bucketed by event id), per-batch deltas under
    ``root/deltas/day=<date>/batch=<id>``."""
    tables.ensure_bucketed_table(spark, name, f"{root}/versions", EVENT_VERSIONS_SCHEMA, buckets)

    def handler(batch: DataFrame, batch_id: int) -> None:
        bad_events_batch(batch.sparkSession, batch, batch_id, name, root)

    return _run(stream, handler, checkpoint, once)


def read_bad_events_daily(spark: SparkSession, root: str) -> DataFrame:
    daily = spark.read.parquet(f"{root}/daily")
    return daily.where(F.col("bad_events") > 0).select(
        "event_date", F.col("bad_events").cast("long"), F.col("events").cast("long"))


# ------------------------------------------------------- sensor daily means

SENSOR_MEANS_SCHEMA = StructType([
    StructField("room_id", schemas.STR), StructField("reading_date", schemas.WEATHER_CLEANED["noted_date"].dataType),
    StructField("readings", LongType()), StructField("temp_sum", schemas.SENSOR_READINGS["temp"].dataType)])


def start_sensor_means_stream(spark: SparkSession, stream: DataFrame, name: str, path: str,
                              checkpoint: str, buckets: int = 16, once: bool = True):
    tables.ensure_bucketed_table(spark, name, path, SENSOR_MEANS_SCHEMA, buckets)
    rows = indoor(stream).where(F.col("temp").isNotNull())
    agg = rows.groupBy("room_id", local_minute_date("noted_date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temp").alias("temp_sum"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        # Update mode: each row is the full running aggregate of its key.
        tables.upsert(batch.sparkSession, batch, name, ["room_id", "reading_date"])

    # Aggregation state kept in RocksDB (off-heap, on local disk, snapshotted to
    # the checkpoint) rather than in executor memory; fixed at the query's
    # first start and recorded in its checkpoint.
    with tables.session_conf(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE}):
        return _run(agg, handler, checkpoint, once, output_mode="update")


def read_sensor_means(spark: SparkSession, name: str) -> DataFrame:
    t = tables.read_table(spark, name)
    return t.select("room_id", "reading_date", "readings",
                    (F.col("temp_sum") / F.col("readings")).alias("mean_temp"))


# ------------------------------------------------------------- entry points

def _fresh(spark: SparkSession, job: str) -> tuple[str, str]:
    """A new data folder and checkpoint folder for one registered run."""
    return run_folder(spark, job), f"{checkpoint_root(spark)}/streams/{job}/{uuid.uuid4().hex}"


def _upsert_query(spark: SparkSession, sf_dir: str, c: ingest.Collection) -> DataFrame:
    root, ck = _fresh(spark, f"stream_{c.table}")
    name = f"stream_{c.table}"
    start_upsert_stream(spark, read_stream(spark, sf_dir, c.source), c, name, root, ck)
    return tables.read_table(spark, name).select(*c.schema.fieldNames())


def stream_sessions_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _upsert_query(spark, sf_dir, ingest.SESSIONS)


def stream_events_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _upsert_query(spark, sf_dir, ingest.EVENTS)


def stream_tickets_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _upsert_query(spark, sf_dir, ingest.TICKETS)


def stream_reviews_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _upsert_query(spark, sf_dir, ingest.REVIEWS)


def stream_routes_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _upsert_query(spark, sf_dir, ingest.ROUTES)


# The writers' clock: minutes after this time.
LEASE_START = datetime(2026, 4, 1, tzinfo=timezone.utc)
LEASE_SPLIT = datetime(2026, 2, 1)


def sessions_sync_with_lease(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three writers with their own checkpoints compete for one session table.

    A writes the earlier landings and stops without a word; B is refused five minutes later; after the lease
    has run out C takes over and writes the rest; then A comes back and is refused.
    """
    root, checkpoint = _fresh(spark, "sessions_lease")
    name, early = "sessions_with_lease", F.col("landed_at") < instant(LEASE_SPLIT)

    def write(writer: str, minute: int, part=None) -> None:
        def derive(docs: DataFrame, ts, carry: tuple) -> DataFrame:
            return ingest.SESSIONS.derive(docs, ts, (*carry, F.lit(writer).alias("written_by")))

        signed = dataclasses.replace(ingest.SESSIONS, derive=derive, schema=StructType(
            [*ingest.SESSIONS.schema.fields, StructField("written_by", schemas.STR)]))
        stream = read_stream(spark, sf_dir, "session_docs")
        lease = TableLease(spark, f"{root}/{signed.table}", writer, lambda: LEASE_START + timedelta(minutes=minute))
        start_upsert_stream(spark, stream if part is None else stream.where(part), signed, name, root,
                            f"{checkpoint}/{writer}", lease=lease)

    write("A", 0, early)
    for writer, minute in (("B", 5), ("C", 15), ("A", 16)):
        try:
            write(writer, minute, ~early if writer == "C" else None)
        except LeaseHeld:
            if writer == "C":
                raise
        else:
            if writer != "C":
                raise RuntimeError(f"{writer} wrote to a table that another writer holds")
    return tables.read_table(spark, name).select("session_id", VERSION, "user_id", "start_time", "end_time", "written_by")


def stream_events_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    root, ck = _fresh(spark, "stream_events_dedupe")
    name = "stream_events_first"
    start_dedupe_stream(spark, read_stream(spark, sf_dir, "event_docs"), name, root, ck)
    return tables.read_table(spark, name).select(*DEDUPE_SCHEMA.fieldNames())


def stream_bad_events_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    root, ck = _fresh(spark, "stream_bad_events_daily")
    start_bad_events_stream(spark, read_stream(spark, sf_dir, "event_docs"), root, ck)
    return read_bad_events_daily(spark, root)


def stream_sensor_daily_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    root, ck = _fresh(spark, "stream_sensor_daily_mean")
    name = "stream_sensor_daily_mean"
    start_sensor_means_stream(spark, read_stream(spark, sf_dir, "sensor_readings"), name,
                              os.path.join(root, name), ck)
    return read_sensor_means(spark, name)


# ---------------------------------------------- independent SQL (DuckDB)
# Final results of the deterministic streams over the whole landed table.

SESSIONS_SYNC_WITH_LEASE_SQL = f"""
SELECT * FROM (
  SELECT session_id, doc_seq, user_id, {coll.iso_utc_sql('start_time')} AS start_time, {coll.iso_utc_sql('end_time')} AS end_time,
         CASE WHEN landed_at < TIMESTAMP '{LEASE_SPLIT.isoformat(sep=' ')}' THEN 'A' ELSE 'C' END AS written_by
  FROM session_docs WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY doc_seq DESC) = 1"""

STREAM_EVENTS_DEDUPE_SQL = f"""
SELECT event_id, doc_seq, {coll.iso_utc_sql('timestamp')} AS event_time, event_type,
       details.path AS path
FROM event_docs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY doc_seq) = 1"""

STREAM_BAD_EVENTS_DAILY_SQL = f"""
WITH cur AS (SELECT CAST({coll.iso_utc_sql('timestamp')} AS DATE) AS event_date,
                    event_type IN ('error', 'failed', 'delayed') AS bad
             FROM event_docs
             QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY doc_seq DESC) = 1)
SELECT event_date, count(*) FILTER (WHERE bad) AS bad_events, count(*) AS events
FROM cur WHERE event_date IS NOT NULL GROUP BY event_date HAVING count(*) FILTER (WHERE bad) > 0"""

STREAM_SENSOR_DAILY_MEAN_SQL = """
SELECT room_id, CAST(strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS reading_date,
       count(*) AS readings, avg(temp) AS mean_temp
FROM sensor_readings WHERE out_in = 'In' AND temp IS NOT NULL GROUP BY ALL"""
