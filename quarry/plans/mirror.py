"""Mirror the source collections into the raw tables, deletions included.

An upsert never removes a row, so documents deleted at the source stay in the raw tables.
After a full read of a collection, a mirror run compares the raw table with the read:
rows are inserted, updated and deleted until both hold the same, and every change is
logged.  A run that finds no difference writes nothing, so it can be repeated safely.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import instant
from quarry.operators.dedupe import first_per_key, last_per_key
from quarry.plans.collections import iso_utc_sql
from quarry.plans.ingest import COLLECTIONS, Collection, ensure_raw_table, required_ok
from quarry.session import run_folder
from quarry.sinks import tables
from quarry.sources.tables import read_table

CHANGES = "row_key string, change string"


def change_of(coll: Collection) -> Column:
    """What became of a row between struct columns ``old`` and ``new``; NULL if nothing.

    Audit columns don't count: those kept from the stored row, and the update time beside them.
    """
    audit = {*coll.keep, "updated_at"} if coll.keep else set()
    old, new = (F.struct(*[F.col(f"{side}.{c}") for c in coll.schema.fieldNames() if c not in audit])
                for side in ("old", "new"))
    return (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
            .when(~old.eqNullSafe(new), "updated"))


def mirror_collection(spark: SparkSession, docs: DataFrame, coll: Collection, root: str, run_ts: datetime,
                      pick: Callable[..., DataFrame] = last_per_key, buckets: int = 64) -> DataFrame:
    """Make the raw table under ``root`` equal to ``docs``, a full read; returns (row_key, change).

    Documents without a required field are quarantined before ``pick`` chooses one of each key's
    landings by ``doc_seq``.  A read without usable documents changes nothing: it is
    taken for a failed read, not for an empty source.  Only buckets with a change are rewritten.
    """
    name = ensure_raw_table(spark, coll, root, buckets)
    buckets = tables.bucket_count(spark, name)
    run = uuid.uuid4().hex
    log = f"{root}/_mirrored/{coll.table}/run={run}"
    typed = coll.derive(docs, instant(run_ts), ("doc_seq",)).withColumn("_ok", required_ok(coll))
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = {r["_ok"]: r["count"] for r in typed.groupBy("_ok").count().collect()}
        if found.get(False):
            (typed.where(~F.col("_ok")).drop("_ok", "doc_seq")
             .write.parquet(f"{root}/_quarantine/{coll.table}/run={run}"))
        if not found.get(True):
            return spark.createDataFrame([], CHANGES)
        rows = pick(typed.where("_ok").drop("_ok"), [coll.key], "doc_seq")
        columns = [F.col(c) for c in coll.schema.fieldNames()]
        key = F.col(coll.key).alias("row_key")
        new = rows.select(key, F.struct(*columns).alias("new"))
        old = tables.read_table(spark, name).select(key, F.struct(*columns).alias("old"))
        both = old.join(new, "row_key", "full_outer").withColumn("change", change_of(coll))
        # each row is kept once, as the table will have it; a deleted one leaves only its key
        after = tables.with_bucket(both, ["row_key"], buckets).select(
            "row_key", tables.BUCKET, "change", F.when(F.col("new").isNotNull(), _row_after(coll)).alias("row"))
        with tables.staged(after) as compared:
            changed = compared.where("change IS NOT NULL")
            changed.select("row_key", "change").write.parquet(log)
            touched = {r[0] for r in changed.select(tables.BUCKET).distinct().collect()}
            _rewrite(spark, compared, name, touched)
    finally:
        typed.unpersist()
    return spark.read.schema(CHANGES).parquet(log)


def _row_after(coll: Collection) -> Column:
    """The row as the read has it; an unchanged one stays as stored, and so do audit columns to be kept."""
    same = F.col("change").isNull()
    return F.struct(*[F.when(same | F.lit(c in coll.keep) & F.col("old").isNotNull(), F.col(f"old.{c}"))
                      .otherwise(F.col(f"new.{c}")).alias(c) for c in coll.schema.fieldNames()])


def _rewrite(spark: SparkSession, compared: DataFrame, name: str, touched: set[int]) -> None:
    """Write the buckets in ``touched`` as the read has them, and empty those that it has no row for."""
    if not touched:
        return
    rows = compared.where(F.col(tables.BUCKET).isin(*touched) & F.col("row").isNotNull()).select("row.*", tables.BUCKET)
    left = {r[0] for r in rows.select(tables.BUCKET).distinct().collect()}
    if left:
        tables.overwrite_partitions(spark, tables.balanced(rows, [tables.BUCKET]), name)
    for bucket in sorted(touched - left):
        tables.clear_partition(spark, name, tables.BUCKET, bucket)


# ------------------------------------------------------------- entry point

# Two full reads of each collection: what had landed by the first one, and what the source still had at the second.
FIRST_READ = datetime(2026, 3, 29)
SECOND_READ_FROM = datetime(2026, 2, 1)
SECOND_READ = datetime(2026, 4, 1)


def sync_with_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, row_key, change): what the second full read of every collection changes."""
    root = run_folder(spark, "mirror")
    changes = []
    for coll in COLLECTIONS:
        docs = read_table(spark, data_dir, coll.source)
        mirror_collection(spark, docs.where(F.col("landed_at") < instant(FIRST_READ)), coll, root, FIRST_READ,
                          first_per_key, buckets=16)
        changed = mirror_collection(spark, docs.where(F.col("landed_at") >= instant(SECOND_READ_FROM)), coll, root,
                                    SECOND_READ, buckets=16)
        changes.append(changed.select(F.lit(coll.source).alias("table_name"), "row_key", "change"))
    return reduce(DataFrame.unionByName, changes)


# --------------------------------------------------- independent SQL (DuckDB)

def _changes_sql(table: str, key: str, required: tuple[str, ...], times: tuple[str, ...], others: tuple[str, ...]) -> str:
    fields = ", ".join([*(f"{iso_utc_sql(t)} AS {t}" for t in times), *others])
    usable = " AND ".join(f"{c} IS NOT NULL" for c in required)
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in (*times, *others))

    def read(landed: str, order: str) -> str:
        return (f"SELECT {key} AS row_key, {fields} FROM {table} WHERE landed_at {landed} AND {usable} "
                f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY doc_seq {order}) = 1")

    first, second = (f"TIMESTAMP '{t.isoformat(sep=' ')}'" for t in (FIRST_READ, SECOND_READ_FROM))
    return f"""
SELECT '{table}' AS table_name, coalesce(a.row_key, b.row_key) AS row_key,
       CASE WHEN a.row_key IS NULL THEN 'inserted' WHEN b.row_key IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM ({read('< ' + first, 'ASC')}) a FULL JOIN ({read('>= ' + second, 'DESC')}) b ON a.row_key = b.row_key
WHERE (a.row_key IS NULL OR b.row_key IS NULL OR {differs})
  AND EXISTS (SELECT 1 FROM {table} WHERE landed_at >= {second} AND {usable})"""


SYNC_WITH_DELETIONS_SQL = "\nUNION ALL\n".join([
    _changes_sql("session_docs", "session_id", ("user_id", "start_time", "end_time"), ("start_time", "end_time"),
                 ("user_id", "pages_visited", "device", "actions")),
    _changes_sql("event_docs", "event_id", ("timestamp", "event_type"), ("timestamp",), ("event_type", "details")),
    _changes_sql("ticket_docs", "ticket_id", ("user_id", "status", "issue_type", "created_at", "updated_at"),
                 ("created_at", "updated_at"), ("user_id", "status", "issue_type", "messages")),
    _changes_sql("route_docs", "user_id", ("last_updated",), ("last_updated",), ("recommended_products",)),
    _changes_sql("review_docs", "review_id", ("user_id", "product_id", "submitted_at"), ("submitted_at",),
                 ("user_id", "product_id", "review_text", "rating", "moderation_status", "flags")),
])
