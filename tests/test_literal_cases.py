"""Small hand-built inputs with known answers, including odd rows.

All documents and rows below are made up for these tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import collections as coll
from quarry.plans import flatten
from quarry.sources import schemas


def _pets(spark, docs):
    rows = [(i, d, datetime(2026, 1, 1)) for i, d in enumerate(docs, start=1)]
    return spark.createDataFrame(rows, schemas.PET_DOCS)


def test_pet_edge_documents(spark):
    docs = _pets(spark, [
        '{"pets": [{"name": "Gravel", "species": "Tortoise", "favFoods": ["clover", "dandelion leaves"], '
        '"birthYear": 1987, "collar": null}]}',
        '{"pets": [{"name": " Pip", "species": "Ferret", "birthYear": " 2021 "}]}',
        '{"pets": [{"name": "Zo\\u00eb", "species": "Parrot", "favFoods": [], "birthYear": "1999"}]}',
        '{"pets": [{"name": "X", "species": "Parrot", "favFoods": ["x", null], "birthYear": null}]}',
        '{"pets": [{"name": "Y", "species": "Parrot", "favFoods": null}]}',
        '{"owner": "nobody"}',
        '{"pets": []}',
    ])
    got = sorted((r.doc_id, r.name, r.fav_foods, r.birth_year)
                 for r in flatten.flatten_pets(docs, datetime(2026, 1, 1)).collect())
    assert got == [(1, "Gravel", "clover, dandelion leaves", 1987), (2, " Pip", None, 2021),
                   (3, "Zoë", "", 1999), (4, "X", "x", None), (5, "Y", None, None)]


def test_non_integer_birth_year_fails(spark):
    docs = _pets(spark, ['{"pets": [{"name": "Z", "birthYear": "twenty"}]}'])
    with pytest.raises(Exception):
        flatten.flatten_pets(docs).collect()


NUTRITION = """<nutrition>
<daily-values><total-fat units="g">70</total-fat><sodium units="mg">2000</sodium></daily-values>
<food><name>Plum dumplings </name><mfr>Hill &amp; Valley</mfr>
<serving units=" bowl">2.5</serving><calories total="415" fat=""/>
<total-fat>7</total-fat><saturated-fat>2</saturated-fat><cholesterol>12</cholesterol>
<sodium>333</sodium><carb>81</carb><fiber>6</fiber><protein>9</protein>
<vitamins><a></a><c>17</c></vitamins><minerals><ca>5</ca><fe>13</fe></minerals></food>
<food><name>Lentil crisps</name><mfr>Northmill</mfr><serving units="g">35</serving><calories total="152" fat="58"/>
<total-fat>6.4</total-fat><saturated-fat>0.7</saturated-fat><cholesterol>0</cholesterol>
<sodium>241</sodium><carb>19</carb><fiber>4</fiber><protein>5</protein></food>
</nutrition>"""


def _foods(spark, docs):
    rows = [(i, d, datetime(2026, 1, 1)) for i, d in enumerate(docs, start=1)]
    return spark.createDataFrame(rows, schemas.FOOD_DOCS)


def test_food_edge_document(spark):
    flat = flatten.flatten_foods(_foods(spark, [NUTRITION, "<nutrition></nutrition>"])).orderBy("food_index")
    rows = [r.asDict() for r in flat.collect()]
    assert len(rows) == 2
    dumplings, crisps = rows
    assert dumplings["food_name"] == "Plum dumplings "
    assert dumplings["manufacturer"] == "Hill & Valley"
    assert dumplings["serving_size"] == "2.5"
    assert (dumplings["calories_total"], dumplings["calories_fat"]) == (415, None)
    assert [dumplings[c] for c in ("vitamin_a", "vitamin_c", "calcium", "iron")] == ["0", "17", "5", "13"]
    assert (dumplings["total_fat"], dumplings["sodium"]) == ("7", "333")
    assert (crisps["vitamin_a"], crisps["calcium"], crisps["total_fat"]) == ("0", "0", "6.4")
    detailed = flatten.flatten_foods_detailed(_foods(spark, [NUTRITION])).orderBy("food_index").collect()
    assert [(r.serving_with_units, r.calories_fat) for r in detailed] == [("2.5  bowl", 0), ("35 g", 58)]
    per_doc = {r.doc_id: (r.food_elements, r.flattened_rows, r.matches)
               for r in flatten.food_element_reconcile(_foods(spark, [NUTRITION, "<nutrition></nutrition>"])).collect()}
    assert per_doc == {1: (2, 2, True), 2: (0, 0, True)}


def test_malformed_xml_fails(spark):
    with pytest.raises(Exception):
        flatten.flatten_foods(_foods(spark, ["<nutrition><food><name>x</food>"])).collect()


def _tickets(spark, rows):
    full = [(tid, "user_1", status, "payment", msgs, "2026-03-02T23:15:00+03:00",
             "2026-03-03T01:15:00Z", seq, datetime(2026, 3, 3)) for tid, status, msgs, seq in rows]
    return spark.createDataFrame(full, schemas.TICKET_DOCS)


def test_reopened_needs_closed_and_user_again(spark):
    def m(sender, text):
        return (sender, text, "2026-03-03T00:00:00Z")
    docs = _tickets(spark, [
        ("t1", "closed", [m("user", "broken AGAIN"), m("support", "sorry")], 1),
        ("t2", "closed", [m("user", "once again please")], 2),
        ("t3", "closed", [m("user", "agaín"), m("user", "aga in")], 3),
        ("t4", "closed", [m("support", "again?"), m("User", "Again")], 4),
        ("t5", "resolved", [m("user", "again")], 5),
        ("t6", "closed", None, 6),
    ])
    got = {r.ticket_id: (r.again_messages, r.reopened) for r in coll.tickets(docs).collect()}
    assert got == {"t1": (1, True), "t2": (1, True), "t3": (0, False), "t4": (0, False),
                   "t5": (1, False), "t6": (0, False)}


def test_offset_timestamps_become_utc(spark):
    docs = _tickets(spark, [("t1", "closed", None, 1)])
    row = coll.tickets(docs).first()
    assert row.created_at == datetime(2026, 3, 2, 20, 15)
    assert row.resolution_seconds == 5 * 3600


def test_daily_extremes_ties_go_to_earlier_date(spark):
    from quarry.plans import sensor
    days = [(3, 41.5), (1, 41.5), (9, 41.5), (2, 40.25), (7, 39.1), (5, 20.0),
            (12, 11.5), (4, 12.25), (11, 13.0), (8, 13.0), (6, 14.75)]
    means = [(date(2024, 5, day), temp) for day, temp in days]
    cleaned = spark.createDataFrame(means, "noted_date date, temp double")
    got = [(r.type, r.rank, r.noted_date.day) for r in
           sensor.daily_extremes(cleaned).orderBy(F.desc("type"), "rank").collect()]
    assert got == [*(("hot", rank, day) for rank, day in enumerate([1, 3, 9, 2, 7], start=1)),
                   *(("cold", rank, day) for rank, day in enumerate([12, 4, 8, 11, 6], start=1))]
