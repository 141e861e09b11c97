"""Declared schemas of landed inputs, raw tables and marts."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STR = StringType()
STR_LIST = ArrayType(StringType())
DEVICE = _s(("type", STR), ("os", STR), ("browser", STR))
DETAILS = _s(("path", STR), ("info", STR))
MESSAGE = _s(("sender", STR), ("message", STR), ("timestamp", STR))
MESSAGES = ArrayType(MESSAGE)

# Landed document collections: one row per landed document; ISO-8601 text times.
SESSION_DOCS = _s(("session_id", STR), ("user_id", STR), ("start_time", STR), ("end_time", STR),
                  ("pages_visited", STR_LIST), ("device", DEVICE), ("actions", STR_LIST),
                  ("doc_seq", LongType()), ("landed_at", TimestampType()))
EVENT_DOCS = _s(("event_id", STR), ("timestamp", STR), ("event_type", STR), ("details", DETAILS),
                ("doc_seq", LongType()), ("landed_at", TimestampType()))
# Events of the courier app also name the user.
COURIER_EVENT_DOCS = _s(("event_id", STR), ("user_id", STR), ("timestamp", STR), ("event_type", STR),
                        ("details", DETAILS), ("doc_seq", LongType()), ("landed_at", TimestampType()))
TICKET_DOCS = _s(("ticket_id", STR), ("user_id", STR), ("status", STR), ("issue_type", STR),
                 ("messages", MESSAGES), ("created_at", STR), ("updated_at", STR),
                 ("doc_seq", LongType()), ("landed_at", TimestampType()))
ROUTE_DOCS = _s(("user_id", STR), ("recommended_products", STR_LIST), ("last_updated", STR),
                ("doc_seq", LongType()), ("landed_at", TimestampType()))
REVIEW_DOCS = _s(("review_id", STR), ("user_id", STR), ("product_id", STR), ("review_text", STR),
                 ("rating", IntegerType()), ("moderation_status", STR), ("flags", STR_LIST),
                 ("submitted_at", STR), ("doc_seq", LongType()), ("landed_at", TimestampType()))

SENSOR_READINGS = _s(("id", STR), ("room_id", STR), ("noted_date", STR), ("temp", DoubleType()),
                     ("out_in", STR))
# Sensor CSV export with its original header names.
SENSOR_CSV = _s(("id", STR), ("room_id/id", STR), ("noted_date", STR), ("temp", DoubleType()),
                ("out/in", STR))

PET_DOCS = _s(("doc_id", LongType()), ("json_data", STR), ("loaded_at", TimestampType()))
FOOD_DOCS = _s(("doc_id", LongType()), ("xml_data", STR), ("loaded_at", TimestampType()))
ROSTER_DOCS = _s(("doc_id", LongType()), ("json_text", STR))

LANDED = {
    "session_docs": SESSION_DOCS,
    "event_docs": EVENT_DOCS,
    "courier_event_docs": COURIER_EVENT_DOCS,
    "ticket_docs": TICKET_DOCS,
    "route_docs": ROUTE_DOCS,
    "review_docs": REVIEW_DOCS,
    "sensor_readings": SENSOR_READINGS,
    "pet_docs": PET_DOCS,
    "food_docs": FOOD_DOCS,
    "roster_docs": ROSTER_DOCS,
}

# Fields that newer documents carry under another name: newer name -> landed name.
RENAMED_FIELDS = {
    "route_docs": {"recommended_routes": "recommended_products"},
    "review_docs": {"object_id": "product_id"},
}


def both_versions(name: str) -> StructType | None:
    """Schema of landed table ``name`` with the fields of older and newer documents."""
    if name not in LANDED:
        return None
    landed = LANDED[name]
    return StructType([*landed.fields, *(StructField(new, landed[old].dataType)
                                         for new, old in RENAMED_FIELDS.get(name, {}).items())])


# Inside a pet document: {"pets": [{name, species, favFoods, birthYear, photo}]}.
# birthYear is read as text so numbers, quoted numbers and padded text all
# arrive intact and a strict cast can reject anything else.
PET_DOCUMENT = _s(("pets", ArrayType(_s(("name", STR), ("species", STR), ("favFoods", STR_LIST),
                                         ("birthYear", STR), ("photo", STR)))))

# Inside a roster document: {"players": [...]}.
ROSTER_DOCUMENT = _s(("players", ArrayType(_s(
    ("id", LongType()), ("name", STR), ("country", STR), ("age", IntegerType()),
    ("position", STR_LIST), ("goals", ArrayType(IntegerType())), ("achievements", STR_LIST)))))

# Root <nutrition> of a food document; every leaf read as text.  Attributes
# arrive as _name fields, element text beside attributes as _VALUE.
FOOD_ELEMENT = _s(
    ("name", STR), ("mfr", STR), ("serving", _s(("_VALUE", STR), ("_units", STR))),
    ("calories", _s(("_total", STR), ("_fat", STR))),
    ("total-fat", STR), ("saturated-fat", STR), ("cholesterol", STR), ("sodium", STR),
    ("carb", STR), ("fiber", STR), ("protein", STR),
    ("vitamins", _s(("a", STR), ("c", STR))), ("minerals", _s(("ca", STR), ("fe", STR))))
NUTRITION_DOCUMENT = _s(("food", ArrayType(FOOD_ELEMENT)))

# Raw (typed) tables.
SESSIONS_RAW = _s(("session_id", STR), ("user_id", STR), ("start_time", TimestampType()),
                  ("end_time", TimestampType()), ("session_duration_seconds", IntegerType()),
                  ("route_points", STR_LIST), ("device", DEVICE), ("driver_actions", STR_LIST),
                  ("created_at", TimestampType()), ("updated_at", TimestampType()))
EVENTS_RAW = _s(("event_id", STR), ("timestamp", TimestampType()), ("event_type", STR),
                ("details", DETAILS), ("created_at", TimestampType()), ("updated_at", TimestampType()))
TICKETS_RAW = _s(("ticket_id", STR), ("user_id", STR), ("status", STR), ("issue_type", STR),
                 ("messages", MESSAGES), ("created_at", TimestampType()),
                 ("updated_at", TimestampType()), ("resolution_time_seconds", IntegerType()),
                 ("messages_count", IntegerType()))
ROUTES_RAW = _s(("user_id", STR), ("recommended_routes", STR_LIST), ("last_updated", TimestampType()),
                ("created_at", TimestampType()), ("updated_at", TimestampType()))
QUALITY_RAW = _s(("review_id", STR), ("user_id", STR), ("object_id", STR), ("review_text", STR),
                 ("rating", IntegerType()), ("moderation_status", STR), ("flags", STR_LIST),
                 ("submitted_at", TimestampType()), ("created_at", TimestampType()),
                 ("updated_at", TimestampType()))

WEATHER_CLEANED = _s(("id", STR), ("room_id", STR), ("noted_date", DateType()),
                     ("temp", DoubleType()), ("out_in", STR), ("loaded_at", TimestampType()))

DEC = DecimalType(12, 2)
ACTIVITY_MART = _s(("user_id", STR), ("deliveries_count", LongType()),
                   ("avg_delivery_duration_minutes", DEC), ("delayed_or_failed_deliveries", LongType()),
                   ("night_deliveries_count", LongType()), ("activity_date", DateType()))
ACTIVITY_MART_V1 = _s(("user_id", STR), ("deliveries_count", LongType()),
                      ("avg_delivery_duration_seconds", DEC),
                      ("problematic_deliveries_count", LongType()), ("activity_date", DateType()))
TICKET_FLOW_MART = _s(("issue_type", STR), ("status", STR), ("tickets_count", LongType()),
                      ("avg_resolution_time_hours", DEC), ("open_tickets_count", LongType()),
                      ("reopened_tickets_count", LongType()), ("snapshot_date", DateType()))
TICKET_MART_V1 = _s(("issue_type", STR), ("status", STR), ("tickets_count", LongType()),
                    ("avg_resolution_time_hours", DEC), ("open_tickets_count", LongType()),
                    ("snapshot_date", DateType()))

