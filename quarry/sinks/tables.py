"""Table storage: create-if-absent, whole-table replace, date-slice replace
and key upserts on Parquet tables registered in the session catalog.

Tables are external Parquet tables at an explicit location.  Raw tables are
partitioned by a key-hash ``bucket`` so an upsert rewrites only the buckets
its increment touches; marts are partitioned by date so a run replaces one
slice and leaves the others alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.session import checkpoint_root

BUCKET = "bucket"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")
    return norm(a) == norm(b)


def ensure_table(spark: SparkSession, name: str, path: str, schema: StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """``CREATE DATABASE/TABLE IF NOT EXISTS`` an external Parquet table.

    ``schema`` lists data columns first and partition columns last.  A catalog
    entry that points elsewhere is re-pointed (only the entry is dropped; an
    external table's files are never deleted).  Partitions that already lie at
    ``path``, from another process or an earlier entry, are registered.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        loc = _location(spark, name)
        if loc is not None and _same_path(loc, path):
            return
        spark.sql(f"DROP TABLE {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet"
              f"{parts} LOCATION '{path}'")
    if partition_by and path_exists(spark, path):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Truncate-and-insert: the table's content becomes exactly ``df``."""
    cols = spark.table(name).columns
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        df.select(*cols).write.mode("overwrite").insertInto(name)
    spark.catalog.refreshTable(name)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to the shared checkpoint folder and read back; the copy goes when the block ends.

    Rows merged from a table can so replace the files that they came from, a lost
    executor reads the copy again, and repeated runs leave nothing behind.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/staged/{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _temp_view(df: DataFrame) -> str:
    view = f"_slice_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    return view


def replace_slice(spark: SparkSession, df: DataFrame, name: str, part_col: str,
                  value: str) -> None:
    """Replace the ``part_col = value`` slice with ``df`` (a static partition).

    Other slices stay untouched; an empty ``df`` clears the slice.
    """
    cols = [c for c in spark.table(name).columns if c != part_col]
    view = _temp_view(df.select(*cols))
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({part_col} = DATE'{value}') "
                  f"SELECT {', '.join('`' + c + '`' for c in cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the statements run inside the block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def overwrite_partitions(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Overwrite exactly the partitions of table ``name`` that ``df`` holds rows for.

    ``insertInto`` follows the session's partition overwrite mode (a writer
    option does not reach it), so dynamic mode is switched on for this write
    only; under static mode the overwrite would empty every other partition.
    """
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        df.select(*spark.table(name).columns).write.mode("overwrite").insertInto(name)
    spark.catalog.refreshTable(name)


def clear_partition(spark: SparkSession, name: str, part_col: str, value: int) -> None:
    """Remove all rows of one partition; a dynamic overwrite leaves partitions without new rows as they are."""
    view = _temp_view(spark.createDataFrame([], spark.table(name).drop(part_col).schema))
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({part_col} = {value}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def replace_slices(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace every partition present in ``df`` (dynamic partition overwrite).

    Rows are gathered by partition first; a large slice is split over several tasks.
    """
    overwrite_partitions(spark, balanced(df, partition_columns(spark, name)), name)


def balanced(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows gathered by ``columns`` for writing: few files for small groups, several tasks for large ones."""
    return df.hint("rebalance", *columns) if columns else df


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Add the key-hash bucket column used to partition raw tables."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]),
                                        F.lit(buckets)).cast("int"))


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
               columns: Sequence[str], keep: Iterable[str] = (),
               stamp_on_update: dict | None = None,
               version: str | None = None, partition_col: str | None = None,
               tracked: Sequence[str] = ()) -> DataFrame:
    """Key upsert as a full outer join.

    - keys only in ``target`` stay as they are (upserts never delete);
    - keys only in ``source`` are inserted with the source values;
    - matched keys take the source values, except columns in ``keep`` (target
      value kept) and columns in ``stamp_on_update`` (set to the given value).
    With ``version``, a matched source row applies only when its version is
    higher than the stored one, so replays and re-deliveries change nothing.
    ``partition_col`` is a function of the keys, never NULL.  With ``tracked`` columns,
    ``_changed`` tells the rows that the source inserted or updated, and ``_before`` has the
    tracked columns of an updated row as they were.
    """
    keep = set(keep)
    stamp_on_update = stamp_on_update or {}
    t = target.select(*columns, F.lit(True).alias("_t")).alias("t")
    s = source.select(*columns, F.lit(True).alias("_s")).alias("s")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    if partition_col is not None:
        cond.append(F.col(f"t.{partition_col}") == F.col(f"s.{partition_col}"))
        keys = [*keys, partition_col]
    joined = t.join(s, on=cond, how="full_outer")
    matched = F.col("t._t").isNotNull() & F.col("s._s").isNotNull()
    inserted = F.col("t._t").isNull()
    if version is not None:
        applies = inserted | (matched & (F.col(f"s.{version}") > F.col(f"t.{version}")))
    else:
        applies = F.col("s._s").isNotNull()
    out = []
    for c in columns:
        if c in keys:
            val = F.when(F.col("s._s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        elif c in keep:
            val = F.when(inserted, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        elif c in stamp_on_update:
            val = (F.when(inserted, F.col(f"s.{c}"))
                   .when(applies, stamp_on_update[c]).otherwise(F.col(f"t.{c}")))
        else:
            val = F.when(applies, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        out.append(val.alias(c))
    if tracked:
        before = F.struct(*[F.col(f"t.{c}").alias(c) for c in tracked])
        out += [F.coalesce(applies, F.lit(False)).alias("_changed"), F.when(matched & applies, before).alias("_before")]
    return joined.select(*out)


def upsert(spark: SparkSession, source: DataFrame, name: str, keys: Sequence[str],
           keep: Iterable[str] = (), stamp_on_update: dict | None = None,
           version: str | None = None, changes: str | None = None, tracked: Sequence[str] = (),
           guard: Callable[[], None] | None = None) -> bool:
    """Upsert ``source`` (one row per key) into table ``name``.

    Only buckets touched by ``source`` are read and rewritten (partition
    pruning on the ``bucket`` column).  The join is partitioned on the whole key, so
    its tasks do not grow with the buckets.  The merged rows are staged before the
    overwrite, so the write never reads the files it replaces.  ``source`` is
    evaluated once.  Returns False (and writes nothing) for an empty source.

    ``changes`` names a new folder for the keys that the source inserts or updates, with
    the ``tracked`` columns ``before`` (NULL if inserted) and ``after``.  It is written before
    the table, so no change can go unnoticed.  ``guard`` is called when the new rows are
    ready and before any file of the table changes; it may raise to stop the write.
    """
    columns = spark.table(name).columns
    part_col = BUCKET if BUCKET in columns else None
    if part_col:
        source = with_bucket(source, keys, bucket_count(spark, name))
    source = source.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if source.isEmpty():
            return False
        target = read_table(spark, name)
        if part_col:
            touched = [r[0] for r in source.select(BUCKET).distinct().collect()]
            target = target.where(F.col(BUCKET).isin(touched))
        rows = merge_rows(target, source, keys, columns, keep, stamp_on_update, version, part_col,
                          tracked if changes else ())
        with staged(rows) as merged:
            if guard:
                guard()
            if changes:
                (merged.where("_changed").select(*keys, F.col("_before").alias("before"), F.struct(*tracked).alias("after"))
                 .write.parquet(changes))
                merged = merged.select(*columns)
            if part_col:
                overwrite_partitions(spark, balanced(merged, [BUCKET]), name)
            else:
                replace_table(spark, merged, name)
    finally:
        source.unpersist()
    return True


def bucket_count(spark: SparkSession, name: str) -> int:
    """Number of key-hash buckets of a raw table."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return int(props["quarry.buckets"])


def ensure_bucketed_table(spark: SparkSession, name: str, path: str, schema: StructType,
                          buckets: int) -> None:
    """Create a raw table partitioned by key-hash bucket.

    A table that exists keeps its bucket count whatever ``buckets`` says: the count is stored
    beside the table's folder, so other processes and new catalog entries find it.
    """
    full = StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())])
    ensure_table(spark, name, path, full, [BUCKET])
    folder, _, table = path.rstrip("/").rpartition("/")
    record = f"{folder}/_buckets/{table}"
    if not path_exists(spark, record):
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(record)
    stored = spark.read.schema("buckets int").parquet(record).first()["buckets"]
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('quarry.buckets' = '{stored}')")
