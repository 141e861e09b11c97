"""Reports over the ingested delivery collections.

Each report reads the landed documents, applies the ingest rules through
``quarry.plans.collections`` (first landed row per key, ISO text parsed to
UTC instants, rows missing required fields dropped) keeping only the columns
it needs, and aggregates with built-in expressions.  List columns are turned
into rows with ``explode`` over ``array_distinct`` so "sessions containing a
value" is a plain count with map-side partial aggregation; no report needs a
join of raw rows except the review overlap, which joins (user, product)
pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.numbers import rounded_ratio, safe_ratio
from quarry.functions.times import iso_instant, is_night, whole_seconds
from quarry.operators.rank import row_number_global
from quarry.plans import collections as coll
from quarry.session import run_folder
from quarry.sources.tables import read_table


def _count() -> Column:
    return F.count(F.lit(1))


def _distinct_values(values: str | Column) -> Column:
    """Distinct non-null elements of a list, in first-seen order."""
    c = F.col(values) if isinstance(values, str) else values
    return F.array_compact(F.array_distinct(c))


def _occurrences(values: str, value: str) -> Column:
    """How many times ``value`` appears in list ``values``."""
    return F.size(F.filter(values, lambda x: x == F.col(value)))


# ------------------------------------------------------------------ sessions

def user_activity(sessions: DataFrame) -> DataFrame:
    """Per user over the whole span: counts, durations, night sessions, first/last start."""
    return sessions.groupBy("user_id").agg(
        _count().alias("sessions"),
        F.count_distinct("start_date").alias("active_days"),
        F.sum("duration").alias("total_duration_seconds"),
        rounded_ratio(F.sum("duration"), _count() * F.lit(60)).alias("avg_duration_minutes"),
        F.count_if(is_night("start_time")).alias("night_sessions"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"))


def device_mix(sessions: DataFrame) -> DataFrame:
    """Sessions and distinct users per start date and device type / os / browser."""
    return sessions.groupBy(
        F.col("start_date").alias("activity_date"),
        F.col("device.type").alias("device_type"),
        F.col("device.os").alias("os"),
        F.col("device.browser").alias("browser"),
    ).agg(_count().alias("sessions"), F.count_distinct("user_id").alias("users"))


def route_points(sessions: DataFrame) -> DataFrame:
    """Per route point: sessions visiting it, sessions starting with it, total visits."""
    rows = sessions.where(F.col("pages_visited").isNotNull()).select(
        "pages_visited", F.explode(_distinct_values("pages_visited")).alias("route_point"))
    rows = rows.select(
        "route_point",
        _occurrences("pages_visited", "route_point").alias("occ"),
        (F.get(F.col("pages_visited"), 0) == F.col("route_point")).alias("is_first"))
    return rows.groupBy("route_point").agg(
        _count().alias("sessions"),
        F.count_if("is_first").alias("first_sessions"),
        F.sum("occ").cast("long").alias("occurrences"))


def action_frequency(sessions: DataFrame) -> DataFrame:
    """Per driver action: sessions and users performing it, share of sessions with a list."""
    with_list = sessions.where(F.col("actions").isNotNull())
    total = with_list.agg(_count().alias("n")).first()["n"]
    rows = with_list.select("user_id", F.explode(_distinct_values("actions")).alias("action"))
    agg = rows.groupBy("action").agg(_count().alias("sessions"),
                                     F.count_distinct("user_id").alias("users"))
    return agg.withColumn("share", safe_ratio(F.col("sessions"), F.lit(total)))


# -------------------------------------------------------------------- events

def event_type_counts(events: DataFrame) -> DataFrame:
    """Events per (date, type, path) with each date's bad-event share."""
    per_group = events.groupBy("event_date", "event_type",
                               F.col("details.path").alias("path")).agg(
        _count().alias("events"),
        F.count_if(coll.is_bad_event()).alias("bad"))
    # Grouped rows only: the per-date window runs over the aggregate, not the events.
    day = Window.partitionBy("event_date")
    share = safe_ratio(F.sum("bad").over(day), F.sum("events").over(day))
    return per_group.select("event_date", "event_type", "path", "events",
                            share.alias("day_bad_share"))


# ------------------------------------------------------------------- tickets

def first_response(ticket_docs: DataFrame) -> DataFrame:
    """Per ticket: earliest support message instant and seconds from creation to it."""
    support_times = F.transform(
        F.filter("messages", lambda m: m["sender"] == "support"),
        lambda m: iso_instant(m["timestamp"]))
    first_at = F.array_min(F.array_compact(support_times))
    user_msgs = F.coalesce(F.size(F.filter("messages", lambda m: m["sender"] == "user")), F.lit(0))
    out = coll.tickets(ticket_docs.withColumns({"first_response_at": first_at, "user_messages": user_msgs.cast("int")}),
                       extra=["first_response_at", "user_messages"])
    return out.select("ticket_id", "issue_type", "status", "first_response_at",
                      whole_seconds("created_at", "first_response_at").cast("long")
                      .alias("first_response_seconds"), "user_messages")


def reopen_rate(tickets: DataFrame) -> DataFrame:
    agg = tickets.groupBy("issue_type").agg(
        _count().alias("tickets"),
        F.count_if(F.col("status") == "closed").alias("closed"),
        F.count_if("reopened").alias("reopened"))
    return agg.withColumn("reopen_rate", safe_ratio(F.col("reopened"), F.col("closed")))


def resolution_times(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "ticket_id", "status", "created_at", "updated_at",
        F.col("resolution_seconds").cast("int").alias("resolution_time_seconds"),
        rounded_ratio(F.col("resolution_seconds"), F.lit(3600)).alias("resolution_hours"),
        "messages_count")


# ------------------------------------------------------------------- reviews

def moderation_summary(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("moderation_status", "rating").agg(
        _count().alias("reviews"),
        F.avg(F.char_length("review_text")).alias("avg_text_chars"),
        F.count_if(F.size("flags") > 0).alias("flagged"),
        F.count_if(F.array_contains("flags", "toxicity_suspected")).alias("toxicity_flagged"))


def flag_counts(reviews: DataFrame) -> DataFrame:
    rows = reviews.select("moderation_status", F.explode(_distinct_values("flags")).alias("flag"))
    return rows.groupBy("flag", "moderation_status").agg(_count().alias("reviews"))


def product_ratings(reviews: DataFrame) -> DataFrame:
    agg = reviews.groupBy("object_id").agg(
        _count().alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.count_if(F.col("moderation_status") == "approved").alias("approved"),
        F.max("submitted_at").alias("last_submitted"))
    return agg.select("object_id", "reviews", "rated", "avg_rating", "approved",
                      safe_ratio(F.col("approved"), F.col("reviews")).alias("approved_share"),
                      "last_submitted")


# ----------------------------------------------------------- recommendations

def review_overlap(routes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per user with recommendations: distinct recommended products and how many
    of them the user reviewed.

    The join key is the (user, product) pair, so a user with many reviews is
    spread over many join keys; reviews are reduced to distinct pairs first.
    """
    recs = routes.select("user_id", _distinct_values("products").alias("p"))
    recs = recs.select("user_id", F.coalesce(F.size("p"), F.lit(0)).cast("long").alias("recommended"),
                       F.explode_outer("p").alias("product"))
    reviewed = (reviews.select("user_id", F.col("object_id").alias("product")).distinct()
                .withColumn("hit", F.lit(1)))
    joined = recs.join(reviewed, ["user_id", "product"], "left")
    return joined.groupBy("user_id").agg(
        F.max("recommended").alias("recommended"),
        F.count("hit").alias("reviewed_recommended"))


def product_popularity(routes: DataFrame) -> DataFrame:
    """Per recommended product: users, occurrences and a dense 1-based rank
    (users descending, product ascending)."""
    rows = routes.where(F.col("products").isNotNull()).select(
        "products", F.explode(_distinct_values("products")).alias("product"))
    agg = rows.select("product", _occurrences("products", "product").alias("occ")).groupBy(
        "product").agg(_count().alias("users"), F.sum("occ").cast("long").alias("occurrences"))
    return row_number_global(agg, [F.desc("users"), F.asc("product")], "rank").select(
        "product", "users", "occurrences", "rank")


# -------------------------------------------------------------- all together

def engagement(sessions: DataFrame, tickets: DataFrame, reviews: DataFrame,
               routes: DataFrame) -> DataFrame:
    """One row per user across the four collections.

    The four per-collection contributions are stacked with ``unionByName`` and
    summed in one aggregation: one shuffle by user instead of three full
    outer joins, and a heavy user is partially aggregated map-side.
    """
    zero = F.lit(0).cast("long")
    none_i = F.lit(None).cast("int")
    none_l = F.lit(None).cast("long")

    def part(df: DataFrame, sessions=zero, tickets=zero, open_t=zero, reviews=zero,
             rating_sum=none_l, rating_n=zero, recommended=none_i) -> DataFrame:
        return df.select("user_id", sessions.alias("sessions"), tickets.alias("tickets"),
                         open_t.alias("open_tickets"), reviews.alias("reviews"),
                         rating_sum.alias("rating_sum"), rating_n.alias("rating_n"),
                         recommended.alias("recommended"))

    one = F.lit(1).cast("long")
    stacked = (part(sessions.select("user_id"), sessions=one)
               .unionByName(part(tickets.select("user_id", "status"), tickets=one,
                                 open_t=F.col("status").isin(*coll.OPEN_STATUSES).cast("long")))
               .unionByName(part(reviews.select("user_id", "rating"), reviews=one,
                                 rating_sum=F.col("rating").cast("long"),
                                 rating_n=F.col("rating").isNotNull().cast("long")))
               .unionByName(part(routes.select("user_id", "products"),
                                 recommended=F.when(F.col("products").isNotNull(),
                                                    F.size("products")).cast("int"))))
    agg = stacked.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"), F.sum("tickets").alias("tickets"),
        F.sum("open_tickets").alias("open_tickets"), F.sum("reviews").alias("reviews"),
        F.max("recommended").alias("recommended"),
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_n").alias("rating_n"))
    return agg.select("user_id", "sessions", "tickets", "open_tickets", "reviews", "recommended",
                      safe_ratio(F.col("rating_sum"), F.col("rating_n")).alias("avg_rating"))


def sessions_as_json(sessions: DataFrame) -> DataFrame:
    """Sessions with list and device fields as compact JSON text (nulls stay NULL)."""
    return sessions.select(
        "session_id",
        F.to_json("pages_visited").alias("route_points_json"),
        F.to_json("device").alias("device_json"),
        F.to_json("actions").alias("driver_actions_json"))


# CSV options of the JSON-text export: quotes inside fields are doubled, as
# RFC 4180 readers expect, instead of Spark's default backslash escaping.
JSON_TEXT_CSV = {"header": "true", "quote": '"', "escape": '"'}


def export_json_text(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**JSON_TEXT_CSV).csv(path)


def read_json_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**JSON_TEXT_CSV).schema(schema).csv(path)


# ------------------------------------------------------------- entry points

def _sessions(spark: SparkSession, sf_dir: str, extra=()) -> DataFrame:
    return coll.sessions(read_table(spark, sf_dir, "session_docs"), extra=list(extra))


def _tickets(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    return coll.tickets(read_table(spark, sf_dir, "ticket_docs"), **kw)


def _reviews(spark: SparkSession, sf_dir: str, extra=()) -> DataFrame:
    return coll.reviews(read_table(spark, sf_dir, "review_docs"), extra=list(extra))


def _routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return coll.routes(read_table(spark, sf_dir, "route_docs"))


def user_activity_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return user_activity(_sessions(spark, sf_dir))


def device_mix_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return device_mix(_sessions(spark, sf_dir, ["device"]))


def route_point_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return route_points(_sessions(spark, sf_dir, ["pages_visited"]))


def driver_action_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    return action_frequency(_sessions(spark, sf_dir, ["actions"]))


def daily_event_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return event_type_counts(coll.events(read_table(spark, sf_dir, "event_docs"), extra=["details"]))


def ticket_first_response_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    return first_response(read_table(spark, sf_dir, "ticket_docs"))


def ticket_reopen_rate_by_issue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reopen_rate(_tickets(spark, sf_dir))


def ticket_reopened_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _tickets(spark, sf_dir).select("ticket_id", "issue_type", "status", "again_messages",
                                          "reopened")


def ticket_resolution_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    return resolution_times(_tickets(spark, sf_dir, required=("created_at", "updated_at")))


def review_moderation_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return moderation_summary(_reviews(spark, sf_dir,
                                       ["moderation_status", "rating", "review_text", "flags"]))


def review_flag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flag_counts(_reviews(spark, sf_dir, ["moderation_status", "flags"]))


def product_rating_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return product_ratings(_reviews(spark, sf_dir, ["rating", "moderation_status"]))


def recommendation_review_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return review_overlap(_routes(spark, sf_dir), _reviews(spark, sf_dir))


def recommended_product_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return product_popularity(_routes(spark, sf_dir))


def user_engagement_360(spark: SparkSession, sf_dir: str) -> DataFrame:
    return engagement(_sessions(spark, sf_dir), _tickets(spark, sf_dir),
                      _reviews(spark, sf_dir, ["rating"]), _routes(spark, sf_dir))


EXPORT_SCHEMA = ("session_id string, route_points_json string, device_json string, "
                 "driver_actions_json string")


def export_sessions_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the JSON-text export as a header CSV folder and return what was written."""
    out = run_folder(spark, "export_sessions_json")
    export_json_text(sessions_as_json(_sessions(spark, sf_dir, ["pages_visited", "device", "actions"])),
                     out)
    return read_json_text(spark, out, EXPORT_SCHEMA)


# ---------------------------------------------- independent SQL (DuckDB)

_S, _E, _T = coll.INGESTED_SESSIONS_SQL, coll.INGESTED_EVENTS_SQL, coll.INGESTED_TICKETS_SQL
_R, _V = coll.INGESTED_ROUTES_SQL, coll.INGESTED_REVIEWS_SQL

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {_S}
SELECT user_id, count(*) AS sessions, count(DISTINCT start_date) AS active_days,
       sum(duration) AS total_duration_seconds,
       {coll.cents_sql(coll.round_half_away_sql('sum(duration)', '60 * count(*)'))} AS avg_duration_minutes,
       count(*) FILTER (WHERE start_hour <= 5 OR start_hour >= 22) AS night_sessions,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM s GROUP BY user_id"""

DAILY_EVENT_TYPE_COUNTS_SQL = f"""
WITH {_E},
g AS (SELECT event_date, event_type, details.path AS path, count(*) AS events,
             count(*) FILTER (WHERE bad) AS bad
      FROM e GROUP BY ALL)
SELECT event_date, event_type, path, events,
       CAST(sum(bad) OVER (PARTITION BY event_date) AS DOUBLE)
         / sum(events) OVER (PARTITION BY event_date) AS day_bad_share
FROM g"""

DEVICE_MIX_DAILY_SQL = f"""
WITH {_S}
SELECT start_date AS activity_date, device.type AS device_type, device.os AS os,
       device.browser AS browser, count(*) AS sessions, count(DISTINCT user_id) AS users
FROM s GROUP BY ALL"""

ROUTE_POINT_POPULARITY_SQL = f"""
WITH {_S},
x AS (SELECT session_id, pages_visited[1] AS first_point, unnest(pages_visited) AS route_point
      FROM s WHERE pages_visited IS NOT NULL)
SELECT route_point, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE first_point = route_point) AS first_sessions,
       count(*) AS occurrences
FROM x WHERE route_point IS NOT NULL GROUP BY route_point"""

DRIVER_ACTION_FREQUENCY_SQL = f"""
WITH {_S},
x AS (SELECT DISTINCT session_id, user_id, unnest(actions) AS action
      FROM s WHERE actions IS NOT NULL),
n AS (SELECT count(*) AS total FROM s WHERE actions IS NOT NULL)
SELECT action, count(*) AS sessions, count(DISTINCT user_id) AS users,
       CAST(count(*) AS DOUBLE) / any_value(n.total) AS share
FROM x, n WHERE action IS NOT NULL GROUP BY action"""

TICKET_REOPEN_RATE_BY_ISSUE_SQL = f"""
WITH {_T}
SELECT issue_type, count(*) AS tickets,
       count(*) FILTER (WHERE status = 'closed') AS closed,
       count(*) FILTER (WHERE status = 'closed' AND again_messages > 0) AS reopened,
       CASE WHEN count(*) FILTER (WHERE status = 'closed') > 0 THEN
         CAST(count(*) FILTER (WHERE status = 'closed' AND again_messages > 0) AS DOUBLE)
         / count(*) FILTER (WHERE status = 'closed') END AS reopen_rate
FROM t GROUP BY issue_type"""

TICKET_REOPENED_DETECTION_SQL = f"""
WITH {_T}
SELECT ticket_id, issue_type, status, CAST(again_messages AS INTEGER) AS again_messages,
       status = 'closed' AND again_messages > 0 AS reopened
FROM t"""

TICKET_RESOLUTION_TIMES_SQL = f"""
WITH tickets AS (
  SELECT ticket_id, status, messages,
         {coll.iso_utc_sql('created_at')} AS created_at, {coll.iso_utc_sql('updated_at')} AS updated_at
  FROM ticket_docs
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY doc_seq) = 1),
t AS (SELECT *, CASE WHEN status IN ('resolved', 'closed')
                     THEN {coll.seconds_between_sql('created_at', 'updated_at')} END AS secs
      FROM tickets WHERE created_at IS NOT NULL AND updated_at IS NOT NULL)
SELECT ticket_id, status, created_at, updated_at, CAST(secs AS INTEGER) AS resolution_time_seconds,
       {coll.cents_sql(coll.round_half_away_sql('secs', '3600'))} AS resolution_hours,
       CAST(coalesce(len(messages), 0) AS INTEGER) AS messages_count
FROM t"""

TICKET_FIRST_RESPONSE_TIME_SQL = f"""
WITH {_T},
f AS (SELECT ticket_id, issue_type, status, created_at,
             list_min(list_transform(list_filter(messages, lambda m: m.sender = 'support'),
                                     lambda m: {coll.iso_utc_sql('m.timestamp')})) AS first_response_at,
             coalesce(len(list_filter(messages, lambda m: m.sender = 'user')), 0) AS user_messages
      FROM t)
SELECT ticket_id, issue_type, status, first_response_at,
       {coll.seconds_between_sql('created_at', 'first_response_at')} AS first_response_seconds,
       CAST(user_messages AS INTEGER) AS user_messages
FROM f"""

REVIEW_MODERATION_SUMMARY_SQL = f"""
WITH {_V}
SELECT moderation_status, rating, count(*) AS reviews, avg(length(review_text)) AS avg_text_chars,
       count(*) FILTER (WHERE len(flags) > 0) AS flagged,
       count(*) FILTER (WHERE list_contains(flags, 'toxicity_suspected')) AS toxicity_flagged
FROM v GROUP BY ALL"""

REVIEW_FLAG_COUNTS_SQL = f"""
WITH {_V},
x AS (SELECT DISTINCT review_id, moderation_status, unnest(flags) AS flag FROM v)
SELECT flag, moderation_status, count(*) AS reviews FROM x WHERE flag IS NOT NULL GROUP BY ALL"""

PRODUCT_RATING_SUMMARY_SQL = f"""
WITH {_V}
SELECT object_id, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE moderation_status = 'approved') AS approved,
       CAST(count(*) FILTER (WHERE moderation_status = 'approved') AS DOUBLE) / count(*) AS approved_share,
       max(submitted_at) AS last_submitted
FROM v GROUP BY object_id"""

RECOMMENDATION_REVIEW_OVERLAP_SQL = f"""
WITH {_R}, {_V},
x AS (SELECT DISTINCT user_id, unnest(products) AS product FROM r),
hits AS (SELECT x.user_id, count(*) AS n FROM x
         WHERE EXISTS (SELECT 1 FROM v WHERE v.user_id = x.user_id AND v.object_id = x.product)
         GROUP BY x.user_id)
SELECT r.user_id, coalesce(len(list_filter(list_distinct(r.products), lambda p: p IS NOT NULL)), 0) AS recommended,
       coalesce(hits.n, 0) AS reviewed_recommended
FROM r LEFT JOIN hits USING (user_id)"""

RECOMMENDED_PRODUCT_POPULARITY_SQL = f"""
WITH {_R},
x AS (SELECT user_id, unnest(products) AS product FROM r WHERE products IS NOT NULL),
g AS (SELECT product, count(DISTINCT user_id) AS users, count(*) AS occurrences
      FROM x WHERE product IS NOT NULL GROUP BY product)
SELECT product, users, occurrences,
       row_number() OVER (ORDER BY users DESC, product COLLATE "C" ASC) AS rank
FROM g"""

USER_ENGAGEMENT_360_SQL = f"""
WITH {_S}, {_T}, {_V}, {_R},
u AS (SELECT user_id FROM s UNION SELECT user_id FROM t UNION SELECT user_id FROM v
      UNION SELECT user_id FROM r)
SELECT u.user_id,
  (SELECT count(*) FROM s WHERE s.user_id = u.user_id) AS sessions,
  (SELECT count(*) FROM t WHERE t.user_id = u.user_id) AS tickets,
  (SELECT count(*) FROM t WHERE t.user_id = u.user_id AND t.status IN ('open', 'in_progress')) AS open_tickets,
  (SELECT count(*) FROM v WHERE v.user_id = u.user_id) AS reviews,
  (SELECT CAST(len(products) AS INTEGER) FROM r WHERE r.user_id = u.user_id) AS recommended,
  (SELECT avg(rating) FROM v WHERE v.user_id = u.user_id) AS avg_rating
FROM u WHERE u.user_id IS NOT NULL"""

EXPORT_SESSIONS_JSON_SQL = f"""
WITH {_S}
SELECT session_id, to_json(pages_visited) AS route_points_json,
       CASE WHEN device IS NOT NULL THEN
         '{{' || concat_ws(',',
           CASE WHEN device.type IS NOT NULL THEN '"type":' || to_json(device.type) END,
           CASE WHEN device.os IS NOT NULL THEN '"os":' || to_json(device.os) END,
           CASE WHEN device.browser IS NOT NULL THEN '"browser":' || to_json(device.browser) END)
         || '}}' END AS device_json,
       to_json(actions) AS driver_actions_json
FROM s"""
