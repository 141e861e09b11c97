"""Jobs over what happened when: courier events inside sessions, ticket status periods, hourly room temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.times import is_night, iso_instant, local_minute
from quarry.operators.dedupe import first_per_key
from quarry.operators.intervals import count_points_inside
from quarry.plans import collections as coll
from quarry.plans import marts, sensor
from quarry.sources.tables import read_table


def session_activity(session_docs: DataFrame, courier_event_docs: DataFrame) -> DataFrame:
    """Activity per day and courier with bad events counted for the sessions that they fall inside.

    An event falls inside every session of its user that is under way at its time, start and end included.
    ``delayed_or_failed_deliveries`` are sessions with a bad event, ``bad_events`` all such events, once per session.
    """
    sessions = coll.sessions(session_docs)
    events = first_per_key(courier_event_docs.select("event_id", "user_id", "timestamp", "event_type", "doc_seq"),
                           ["event_id"], "doc_seq").where(coll.is_bad_event())
    inside = count_points_inside(
        sessions.select(F.col("session_id").alias("id"), F.col("user_id").alias("key"),
                        F.col("start_time").alias("start"), F.col("end_time").alias("end")),
        events.select(F.col("user_id").alias("key"), iso_instant("timestamp").alias("at")))
    counted = sessions.join(inside.withColumnRenamed("id", "session_id"), "session_id", "left")
    return counted.groupBy(F.col("start_date").alias("activity_date"), "user_id").agg(
        F.count("*").alias("deliveries_count"),
        marts.twice_rounded_minutes(F.sum("duration"), F.count("*")).alias("avg_delivery_duration_minutes"),
        F.count_if(F.col("points") > 0).alias("delayed_or_failed_deliveries"),
        F.coalesce(F.sum("points"), F.lit(0)).alias("bad_events"),
        F.count_if(is_night("start_time")).alias("night_deliveries_count"))


def status_periods(ticket_docs: DataFrame) -> DataFrame:
    """Periods of equal status of every ticket, from its successive landings.

    Copies of a landing count once, and of landings at the same time the latest document.  So a ticket's rows are few
    before they meet in a window.  A period lasts until the next one begins; the latest is open.
    """
    landings = (ticket_docs.where("status is not null").groupBy("ticket_id", "landed_at")
                .agg(F.max_by("status", "doc_seq").alias("status")))
    in_order = Window.partitionBy("ticket_id").orderBy("landed_at")
    changed = ~F.lag("status").over(in_order).eqNullSafe(F.col("status"))
    numbered = (landings.withColumn("changed", changed.cast("int"))
                .withColumn("period_no", F.sum("changed").over(in_order).cast("int")))
    periods = numbered.groupBy("ticket_id", "period_no").agg(
        F.first("status").alias("status"), F.min("landed_at").alias("valid_from"), F.count("*").alias("landings"))
    until = F.lead("valid_from").over(Window.partitionBy("ticket_id").orderBy("period_no"))
    return periods.select("ticket_id", "period_no", "status", "valid_from", until.alias("valid_to"), "landings")


def hourly_series(readings: DataFrame) -> DataFrame:
    """Mean cleaned temperature of every room for every hour from its first reading to its last.

    An hour without readings repeats the mean of the latest hour that has some.  Readings are summed up per room
    and hour wherever they lie; only one row per hour of a room goes through the window that finds its gaps, and a gap
    is filled day by day, so that it may be of any length.
    """
    hour = F.date_trunc("hour", local_minute("noted_date"))
    hours = (sensor.within_bounds(readings, sensor.clip_bounds(readings)).where("room_id is not null")
             .groupBy("room_id", hour.alias("hour")).agg(F.count("*").alias("readings"), F.avg("temp").alias("mean_temp")))
    following = F.lead("hour").over(Window.partitionBy("room_id").orderBy("hour"))
    last = F.coalesce(following - F.expr("interval 1 hour"), F.col("hour"))
    days = hours.withColumn("last", last).withColumn(
        "day", F.explode(F.sequence(F.date_trunc("day", "hour"), F.date_trunc("day", "last"), F.expr("interval 1 day"))))
    within = F.sequence(F.greatest("hour", "day"), F.least("last", F.col("day") + F.expr("interval 23 hours")),
                        F.expr("interval 1 hour"))
    filled = days.withColumn("reading_hour", F.explode(within))
    return filled.select("room_id", "reading_hour",
                         F.when(F.col("reading_hour") == F.col("hour"), F.col("readings")).otherwise(0).alias("readings"), "mean_temp")


# ------------------------------------------------------------------- entry points

def session_events_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_activity(read_table(spark, data_dir, "session_docs"), read_table(spark, data_dir, "courier_event_docs"))


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_periods(read_table(spark, data_dir, "ticket_docs"))


def sensor_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_series(read_table(spark, data_dir, "sensor_readings"))


# ---------------------------------------------- independent SQL (DuckDB)

_CENTS = coll.round_half_away_sql("sum(duration)", "count(*)")

SESSION_EVENTS_JOIN_SQL = f"""
WITH {coll.INGESTED_SESSIONS_SQL},
bad AS (
  SELECT user_id, {coll.iso_utc_sql('timestamp')} AS ts FROM (
    SELECT * FROM courier_event_docs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY doc_seq) = 1)
  WHERE event_type IN ('error', 'failed', 'delayed')),
inside AS (
  SELECT session_id, any_value(start_date) AS activity_date, any_value(s.user_id) AS user_id,
         any_value(duration) AS duration, any_value(start_hour) AS start_hour, count(bad.ts) AS n
  FROM s LEFT JOIN bad ON bad.user_id = s.user_id AND bad.ts BETWEEN s.start_time AND s.end_time
  GROUP BY session_id)
SELECT activity_date, user_id, count(*) AS deliveries_count,
       {coll.cents_sql(f"sign({_CENTS}) * ((2 * abs({_CENTS}) + 60) // 120)")} AS avg_delivery_duration_minutes,
       count(*) FILTER (WHERE n > 0) AS delayed_or_failed_deliveries, CAST(sum(n) AS BIGINT) AS bad_events,
       count(*) FILTER (WHERE start_hour <= 5 OR start_hour >= 22) AS night_deliveries_count
FROM inside GROUP BY ALL"""

TICKET_STATUS_HISTORY_SQL = """
WITH l AS (
  SELECT DISTINCT ticket_id, status, landed_at, doc_seq FROM ticket_docs WHERE status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id, landed_at ORDER BY doc_seq DESC) = 1),
g AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY landed_at)
            - row_number() OVER (PARTITION BY ticket_id, status ORDER BY landed_at) AS island FROM l),
p AS (SELECT ticket_id, status, island, min(landed_at) AS valid_from, count(*) AS landings FROM g GROUP BY ALL)
SELECT ticket_id, CAST(row_number() OVER w AS INTEGER) AS period_no, status, valid_from,
       lead(valid_from) OVER w AS valid_to, landings
FROM p WINDOW w AS (PARTITION BY ticket_id ORDER BY valid_from)"""

SENSOR_HOURLY_SERIES_SQL = """
WITH r AS (SELECT *, date_trunc('hour', strptime(noted_date, '%d-%m-%Y %H:%M')) AS hour FROM sensor_readings WHERE out_in = 'In'),
b AS (SELECT quantile_cont(temp, 0.05) AS lo, quantile_cont(temp, 0.95) AS hi FROM r),
h AS (SELECT room_id, hour, count(*) AS readings, avg(temp) AS mean_temp
      FROM r, b WHERE temp BETWEEN lo AND hi AND room_id IS NOT NULL GROUP BY ALL),
span AS (SELECT room_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS reading_hour FROM h GROUP BY room_id)
SELECT span.room_id, reading_hour, CASE WHEN h.hour = reading_hour THEN readings ELSE 0 END AS readings, mean_temp
FROM span ASOF JOIN h ON span.room_id = h.room_id AND span.reading_hour >= h.hour"""
