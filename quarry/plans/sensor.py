"""Sensor reading jobs: cleaning with exact percentile clipping, daily means,
hot/cold extremes, full and incremental loads of ``weather_cleaned``, and
per-room / per-hour profiles.

Cleaned readings are handed on as a CSV folder.  It also holds the file and row that each reading came
from, so the loads can keep an id's last reading although the rows of a folder have no order.

The clip bounds are two scalars found by a few distributed aggregations (see
``operators.quantiles``); they then enter the plan as literals, so the range filter
is pushed into the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from quarry.functions.times import instant, local_minute, local_minute_date
from quarry.operators.quantiles import exact_percentiles
from quarry.session import run_folder
from quarry.sinks import csv_files, tables
from quarry.sources import schemas
from quarry.sources.tables import read_table, scan_order

INDOOR = "In"
OUTDOOR = "Out"
CLEAN_COLUMNS = ["id", "room_id", "noted_date", "temp", "out_in"]


def indoor(readings: DataFrame) -> DataFrame:
    """Rows whose ``out_in`` is exactly 'In' (case and blanks count)."""
    return readings.where(F.col("out_in") == INDOOR)


def percentile_bounds(readings: DataFrame, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """One row: n, exact ``lo`` and ``hi`` percentiles (linear interpolation) of indoor temp."""
    size, found = exact_percentiles(indoor(readings), "temp", [lo, hi])
    low, high = (F.lit(x).cast("double") for x in found)
    return readings.sparkSession.range(1).select(F.lit(size).cast("long").alias("n"), low.alias("p05"), high.alias("p95"))


def clip_bounds(readings: DataFrame, lo: float = 0.05, hi: float = 0.95) -> tuple[float | None, float | None]:
    """The two clip bounds as Python floats."""
    return tuple(exact_percentiles(indoor(readings), "temp", [lo, hi])[1])


def within_bounds(readings: DataFrame, bounds: tuple[float | None, float | None]) -> DataFrame:
    """Indoor readings with temp inside ``bounds`` (none if these are None)."""
    if bounds[0] is None:
        return indoor(readings).where(F.lit(False))
    return indoor(readings).where(F.col("temp").between(*map(F.lit, bounds)))


def clean_readings(readings: DataFrame, lo: float = 0.05, hi: float = 0.95,
                   bounds: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Indoor readings, date-normalised, with temp inside the percentile range.

    Null temps drop out (a comparison with NULL is not true); repeated rows
    and ids are kept.
    """
    rows = within_bounds(readings, bounds if bounds is not None else clip_bounds(readings, lo, hi))
    extra = [c for c in rows.columns if c not in CLEAN_COLUMNS]
    return rows.select("id", "room_id", local_minute_date("noted_date").alias("noted_date"),
                       "temp", "out_in", *extra)


def daily_mean(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("noted_date").agg(F.avg("temp").alias("mean_temp"),
                                             F.count(F.lit(1)).alias("readings"))


def daily_extremes(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hottest and ``k`` coldest days by mean temp; ties go to the earlier date.

    Each side is a distributed top-k (TakeOrderedAndProject) over the daily
    means; ranks are numbered over the k rows only.
    """
    means = daily_mean(cleaned).select("noted_date", F.col("mean_temp").alias("temp"))
    hot_order = [F.desc("temp"), F.asc("noted_date")]
    cold_order = [F.asc("temp"), F.asc("noted_date")]
    hot = means.orderBy(*hot_order).limit(k)
    cold = means.orderBy(*cold_order).limit(k)
    hot = hot.select(F.lit("hot").alias("type"),
                     F.row_number().over(Window.orderBy(*hot_order)).cast("int").alias("rank"),
                     "noted_date", "temp")
    cold = cold.select(F.lit("cold").alias("type"),
                       F.row_number().over(Window.orderBy(*cold_order)).cast("int").alias("rank"),
                       "noted_date", "temp")
    return hot.unionByName(cold)


CLEANED_CSV_SCHEMA = StructType([*(f for f in schemas.WEATHER_CLEANED.fields if f.name != "loaded_at"),
                                 StructField("source_file", StringType()), StructField("source_row", LongType())])


def transform_readings(readings: DataFrame, cleaned_dir: str, extremes_dir: str,
                       k: int = 5) -> None:
    """Clean readings, write them as a header CSV folder, and write the
    ``2k`` extremes as one CSV file (hot by rank, then cold by rank).

    ``readings`` may have the file order ``_ord``; without it the rows can be read, but not loaded.

    The cleaned rows are persisted, so the extremes reuse them without a
    second read of the source.  The extremes are at most ``2k`` rows, so one
    output partition is safe.
    """
    if "_ord" not in readings.columns:
        readings = readings.withColumn("_ord", F.lit(None).cast("struct<file: string, row: long>"))
    cleaned = (clean_readings(readings).select(*CLEAN_COLUMNS, F.col("_ord.file").alias("source_file"),
                                               F.col("_ord.row").alias("source_row"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        csv_files.write_csv(cleaned, cleaned_dir)
        (daily_extremes(cleaned, k).coalesce(1)
         .sortWithinPartitions(F.when(F.col("type") == "hot", 0).otherwise(1), "rank")
         .select("noted_date", "temp", "type")
         .write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
         .csv(extremes_dir))
    finally:
        cleaned.unpersist()


EXTREMES_CSV_SCHEMA = "noted_date date, temp double, type string"


def read_extremes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The extremes file with each row's rank taken from its position in the file."""
    rows = (spark.read.option("header", True).option("dateFormat", "yyyy-MM-dd")
            .schema(EXTREMES_CSV_SCHEMA).csv(path)
            # One small file: scan order is file order.
            .withColumn("_pos", F.monotonically_increasing_id()))
    # At most 2k rows: one small window per type.
    rank = F.row_number().over(Window.partitionBy("type").orderBy("_pos")).cast("int")
    return rows.select("type", rank.alias("rank"), "noted_date", "temp")


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned readings of a folder that ``transform_readings`` wrote."""
    return csv_files.read_csv(spark, path, CLEANED_CSV_SCHEMA).select(*CLEAN_COLUMNS)


def ordered_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same with their place among the raw readings (``_ord``); a folder without places is refused."""
    rows = csv_files.read_csv(spark, path, CLEANED_CSV_SCHEMA)
    place = F.when(F.col("source_row").isNull(), F.raise_error(F.lit("cleaned readings without a stored order")))
    return rows.select(*CLEAN_COLUMNS, place.otherwise(F.struct(F.col("source_file").alias("file"),
                                                                F.col("source_row").alias("row"))).alias("_ord"))


# ------------------------------------------------------------------ loads

WEATHER_KEYS = ["id"]


def last_cleaned_per_id(cleaned: DataFrame) -> DataFrame:
    """One row per id: its last cleaned row in file order (``_ord``)."""
    from quarry.operators.dedupe import last_per_key
    return last_per_key(cleaned, WEATHER_KEYS, "_ord").drop("_ord")


def ordered_readings(spark: SparkSession, path: str) -> DataFrame:
    """Sensor readings with their file-order column ``_ord``; missing source raises."""
    from quarry.sources.tables import read_parquet
    return read_parquet(spark, path, schemas.SENSOR_READINGS).withColumn("_ord", scan_order())


def ensure_weather_table(spark: SparkSession, name: str, path: str, buckets: int) -> None:
    tables.ensure_bucketed_table(spark, name, path, schemas.WEATHER_CLEANED, buckets)


def load_full(spark: SparkSession, readings: DataFrame, name: str, path: str,
              run_ts: datetime, buckets: int = 64, where=None,
              bounds: tuple | None = None) -> None:
    """Full rebuild of the weather table from raw readings: one row per id, last occurrence wins."""
    cleaned = clean_readings(readings, bounds=bounds)
    replace_weather(spark, cleaned if where is None else cleaned.where(where), name, path, run_ts, buckets)


def replace_weather(spark: SparkSession, cleaned: DataFrame, name: str, path: str, run_ts: datetime,
                    buckets: int = 64) -> None:
    """Make the weather table hold exactly the last of the ``cleaned`` rows of every id."""
    rows = last_cleaned_per_id(cleaned).withColumn("loaded_at", instant(run_ts))
    ensure_weather_table(spark, name, path, buckets)
    bucketed = tables.with_bucket(rows, WEATHER_KEYS, tables.bucket_count(spark, name))
    tables.replace_table(spark, tables.balanced(bucketed, [tables.BUCKET]), name)


def load_incremental(spark: SparkSession, readings: DataFrame, name: str, today: date,
                     run_ts: datetime, days_back: int = 3,
                     bounds: tuple | None = None) -> bool:
    """Upsert cleaned rows dated on or after ``today - days_back`` into the table.

    Percentile bounds come from all indoor rows.  The table must be registered.
    """
    return upsert_weather(spark, clean_readings(readings, bounds=bounds), name, today, run_ts, days_back)


def upsert_weather(spark: SparkSession, cleaned: DataFrame, name: str, today: date, run_ts: datetime,
                   days_back: int = 3) -> bool:
    """Upsert the last of the recent ``cleaned`` rows of every id.

    New ids get ``run_ts`` as loaded_at; updated ids keep theirs.  An empty increment
    writes nothing (returns False).
    """
    cleaned = cleaned.where(F.col("noted_date") >= F.lit(today - timedelta(days=days_back)))
    rows = last_cleaned_per_id(cleaned).withColumn("loaded_at", instant(run_ts))
    return tables.upsert(spark, rows, name, WEATHER_KEYS, keep=["loaded_at"])


def load_full_csv(spark: SparkSession, cleaned_dir: str, name: str, path: str, run_ts: datetime, buckets: int = 64) -> None:
    """Full load of the weather table from the folder of cleaned readings."""
    replace_weather(spark, ordered_cleaned_csv(spark, cleaned_dir), name, path, run_ts, buckets)


def load_incremental_csv(spark: SparkSession, cleaned_dir: str, name: str, path: str, today: date, run_ts: datetime,
                         days_back: int = 3, buckets: int = 64) -> bool:
    """Incremental load from the folder of cleaned readings, also into a table that another process made."""
    cleaned = ordered_cleaned_csv(spark, cleaned_dir)
    ensure_weather_table(spark, name, path, buckets)
    return upsert_weather(spark, cleaned, name, today, run_ts, days_back)


def weather_table(spark: SparkSession, name: str) -> DataFrame:
    return tables.read_table(spark, name).drop(tables.BUCKET)


# ------------------------------------------------------------- profiles

def room_daily_stats(readings: DataFrame) -> DataFrame:
    rows = readings.where(F.col("temp").isNotNull())
    return rows.groupBy("room_id", local_minute_date("noted_date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.avg("temp").alias("mean_temp"))


def in_out_daily_gap(readings: DataFrame) -> DataFrame:
    rows = readings.where(F.col("temp").isNotNull() & F.col("out_in").isin(INDOOR, OUTDOOR))
    is_in = F.col("out_in") == INDOOR
    daily = rows.groupBy(local_minute_date("noted_date").alias("reading_date")).agg(
        F.avg(F.when(is_in, F.col("temp"))).alias("in_mean"),
        F.avg(F.when(~is_in, F.col("temp"))).alias("out_mean"),
        F.count_if(is_in).alias("in_readings"),
        F.count_if(~is_in).alias("out_readings"))
    return daily.select("reading_date", "in_mean", "out_mean",
                        (F.col("in_mean") - F.col("out_mean")).alias("gap"),
                        "in_readings", "out_readings")


def hourly_profile(readings: DataFrame) -> DataFrame:
    rows = indoor(readings).where(F.col("temp").isNotNull())
    return rows.groupBy("room_id", F.hour(local_minute("noted_date")).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean_temp"))


def reading_quality(readings: DataFrame) -> DataFrame:
    """Per reading date: what the cleaning job drops or has to choose between.

    readings: all rows; null_temp: rows without a temperature; dirty_out_in:
    rows whose ``out_in`` is neither exactly 'In' nor 'Out'; repeated_rows:
    rows that exactly repeat an earlier row; corrected_ids: ids sent again
    with another temperature.  Exact copies are collapsed by one aggregation
    over all columns, so repeats never gather beyond their own group.
    """
    day = local_minute_date("noted_date").alias("reading_date")
    per_row = readings.groupBy("id", "room_id", "noted_date", "temp", "out_in").agg(
        F.count(F.lit(1)).alias("copies"))
    per_id = per_row.groupBy("id", day).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum(F.when(F.col("temp").isNull(), F.col("copies"))).alias("null_temp"),
        F.sum(F.when(~F.col("out_in").isin(INDOOR, OUTDOOR) | F.col("out_in").isNull(),
                     F.col("copies"))).alias("dirty"),
        F.count_distinct("temp").alias("temps"))
    return per_id.groupBy("reading_date").agg(
        F.sum("rows").cast("long").alias("readings"),
        F.coalesce(F.sum("null_temp"), F.lit(0)).cast("long").alias("null_temp"),
        F.coalesce(F.sum("dirty"), F.lit(0)).cast("long").alias("dirty_out_in"),
        F.sum("repeats").cast("long").alias("repeated_rows"),
        F.count_if(F.col("temps") > 1).alias("corrected_ids"))


# ------------------------------------------------------------- entry points

def sensor_percentile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return percentile_bounds(read_table(spark, sf_dir, "sensor_readings"))


def clean_sensor_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the transform job into a fresh folder and return the cleaned CSV rows."""
    out = run_folder(spark, "sensor_transform")
    transform_readings(read_table(spark, sf_dir, "sensor_readings"), f"{out}/cleaned", f"{out}/extremes")
    return read_cleaned_csv(spark, f"{out}/cleaned")


def sensor_daily_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the transform job into a fresh folder and return the extremes file's rows."""
    out = run_folder(spark, "sensor_transform")
    transform_readings(read_table(spark, sf_dir, "sensor_readings"), f"{out}/cleaned", f"{out}/extremes")
    return read_extremes_csv(spark, f"{out}/extremes")


def sensor_daily_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_mean(clean_readings(read_table(spark, sf_dir, "sensor_readings")))


FULL_LOAD_RUN_TS = datetime(2025, 12, 31, 0, 0, 0)
INCREMENTAL_TODAY = date(2025, 12, 31)
INCREMENTAL_DAYS_BACK = 3
# Load time of the starting table, and run time of the incremental run.
INCREMENTAL_T1 = datetime(2025, 12, 30, 0, 0, 0)
INCREMENTAL_T2 = datetime(2025, 12, 31, 0, 0, 0)


def sensor_full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    from quarry.sources.tables import table_location
    root = run_folder(spark, "weather_full")
    readings = ordered_readings(spark, table_location(sf_dir, "sensor_readings"))
    load_full(spark, readings, "weather_cleaned", f"{root}/weather_cleaned", FULL_LOAD_RUN_TS)
    return weather_table(spark, "weather_cleaned")


def sensor_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start from a full load of rows before the cutoff, then run the incremental load."""
    from quarry.sources.tables import table_location
    root = run_folder(spark, "weather_incremental")
    readings = ordered_readings(spark, table_location(sf_dir, "sensor_readings"))
    bounds = clip_bounds(readings)
    cutoff = INCREMENTAL_TODAY - timedelta(days=INCREMENTAL_DAYS_BACK)
    load_full(spark, readings, "weather_cleaned", f"{root}/weather_cleaned", INCREMENTAL_T1,
              where=F.col("noted_date") < F.lit(cutoff), bounds=bounds)
    load_incremental(spark, readings, "weather_cleaned", INCREMENTAL_TODAY, INCREMENTAL_T2,
                     INCREMENTAL_DAYS_BACK, bounds=bounds)
    return weather_table(spark, "weather_cleaned")


def weather_cleaned_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The scheduled chain: write the cleaned CSV folder, then run the full and the incremental load from it."""
    from quarry.sources.tables import table_location
    root = run_folder(spark, "weather_csv")
    cleaned, table = f"{root}/cleaned", f"{root}/weather_cleaned"
    transform_readings(ordered_readings(spark, table_location(sf_dir, "sensor_readings")), cleaned, f"{root}/extremes")
    load_full_csv(spark, cleaned, "weather_cleaned", table, INCREMENTAL_T1)
    load_incremental_csv(spark, cleaned, "weather_cleaned", table, INCREMENTAL_TODAY, INCREMENTAL_T2, INCREMENTAL_DAYS_BACK)
    return weather_table(spark, "weather_cleaned")


def sensor_room_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return room_daily_stats(read_table(spark, sf_dir, "sensor_readings"))


def sensor_in_out_daily_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return in_out_daily_gap(read_table(spark, sf_dir, "sensor_readings"))


def sensor_reading_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reading_quality(read_table(spark, sf_dir, "sensor_readings"))


def sensor_hourly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hourly_profile(read_table(spark, sf_dir, "sensor_readings"))


# ---------------------------------------------- independent SQL (DuckDB)
# Over the landed table registered as a view named sensor_readings.

_NOTED = "strptime(noted_date, '%d-%m-%Y %H:%M')"
_BOUNDS_CTE = """
bounds AS (
  SELECT quantile_cont(temp, 0.05) AS p05, quantile_cont(temp, 0.95) AS p95
  FROM sensor_readings WHERE out_in = 'In' AND temp IS NOT NULL)"""
_CLEANED_CTE = f"""{_BOUNDS_CTE},
cleaned AS (
  SELECT id, room_id, CAST({_NOTED} AS DATE) AS noted_date, temp, out_in
  FROM sensor_readings, bounds
  WHERE out_in = 'In' AND temp BETWEEN bounds.p05 AND bounds.p95)"""

SENSOR_PERCENTILE_BOUNDS_SQL = """
SELECT count(*) AS n, quantile_cont(temp, 0.05) AS p05, quantile_cont(temp, 0.95) AS p95
FROM sensor_readings WHERE out_in = 'In' AND temp IS NOT NULL"""

CLEAN_SENSOR_READINGS_SQL = f"""
WITH {_CLEANED_CTE}
SELECT id, room_id, noted_date, temp, out_in FROM cleaned"""

SENSOR_DAILY_MEAN_SQL = f"""
WITH {_CLEANED_CTE}
SELECT noted_date, avg(temp) AS mean_temp, count(*) AS readings FROM cleaned GROUP BY noted_date"""

SENSOR_DAILY_EXTREMES_SQL = f"""
WITH {_CLEANED_CTE},
m AS (SELECT noted_date, avg(temp) AS temp FROM cleaned GROUP BY noted_date),
hot AS (SELECT 'hot' AS type, CAST(row_number() OVER (ORDER BY temp DESC, noted_date) AS INTEGER) AS rank,
               noted_date, temp FROM m),
cold AS (SELECT 'cold' AS type, CAST(row_number() OVER (ORDER BY temp ASC, noted_date) AS INTEGER) AS rank,
                noted_date, temp FROM m)
SELECT * FROM hot WHERE rank <= 5 UNION ALL SELECT * FROM cold WHERE rank <= 5"""

SENSOR_ROOM_DAILY_STATS_SQL = f"""
SELECT room_id, CAST({_NOTED} AS DATE) AS reading_date, count(*) AS readings,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp
FROM sensor_readings WHERE temp IS NOT NULL GROUP BY ALL"""

SENSOR_IN_OUT_DAILY_GAP_SQL = f"""
WITH d AS (
  SELECT CAST({_NOTED} AS DATE) AS reading_date,
         avg(temp) FILTER (WHERE out_in = 'In') AS in_mean,
         avg(temp) FILTER (WHERE out_in = 'Out') AS out_mean,
         count(*) FILTER (WHERE out_in = 'In') AS in_readings,
         count(*) FILTER (WHERE out_in = 'Out') AS out_readings
  FROM sensor_readings WHERE temp IS NOT NULL AND out_in IN ('In', 'Out') GROUP BY 1)
SELECT reading_date, in_mean, out_mean, in_mean - out_mean AS gap, in_readings, out_readings FROM d"""

SENSOR_HOURLY_PROFILE_SQL = f"""
SELECT room_id, CAST(hour({_NOTED}) AS INTEGER) AS hour, count(*) AS readings, avg(temp) AS mean_temp
FROM sensor_readings WHERE temp IS NOT NULL AND out_in = 'In' GROUP BY ALL"""

SENSOR_READING_QUALITY_SQL = f"""
WITH r AS (SELECT id, room_id, noted_date, temp, out_in, count(*) AS copies
           FROM sensor_readings GROUP BY ALL),
i AS (SELECT id, CAST({_NOTED} AS DATE) AS reading_date, sum(copies) AS rows,
             sum(copies - 1) AS repeats,
             sum(copies) FILTER (WHERE temp IS NULL) AS null_temp,
             sum(copies) FILTER (WHERE out_in IS NULL OR out_in NOT IN ('In', 'Out')) AS dirty,
             count(DISTINCT temp) AS temps
      FROM r GROUP BY ALL)
SELECT reading_date, CAST(sum(rows) AS BIGINT) AS readings,
       CAST(coalesce(sum(null_temp), 0) AS BIGINT) AS null_temp,
       CAST(coalesce(sum(dirty), 0) AS BIGINT) AS dirty_out_in,
       CAST(sum(repeats) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE temps > 1) AS corrected_ids
FROM i GROUP BY reading_date"""
