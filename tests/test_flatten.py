"""Document flattening checked against a plain-Python reading of the same documents."""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from quarry.plans import flatten


def _docs(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _int(v):
    if v is None:
        return None
    return int(str(v).strip())


def _pets(folder):
    out = []
    for d in _docs(folder, "pet_docs"):
        for p in (json.loads(d["json_data"]).get("pets") or []):
            foods = p.get("favFoods")
            out.append((d["doc_id"], p.get("name"), p.get("species"),
                        None if foods is None else ", ".join(f for f in foods if f is not None),
                        _int(p.get("birthYear")), p.get("photo"), foods))
    return out


def _foods(folder):
    out = []
    for d in _docs(folder, "food_docs"):
        root = ET.fromstring(d["xml_data"])
        for i, f in enumerate(root.findall("food"), start=1):
            def text(path, zero=False):
                e = f.find(path)
                t = None if e is None else (e.text or "")
                return (t or "0") if zero else t
            cal = f.find("calories")
            total = None if cal is None else cal.get("total")
            fat = None if cal is None else cal.get("fat")
            serving = f.find("serving")
            out.append(dict(
                doc_id=d["doc_id"], food_index=i, food_name=text("name"), manufacturer=text("mfr"),
                serving_size=text("serving"), units=None if serving is None else serving.get("units"),
                calories_total=_int(total) if total else None,
                calories_fat=_int(fat) if fat else None,
                total_fat=text("total-fat"), saturated_fat=text("saturated-fat"),
                cholesterol=text("cholesterol"), sodium=text("sodium"), carb=text("carb"),
                fiber=text("fiber"), protein=text("protein"),
                vitamin_a=text("vitamins/a", True), vitamin_c=text("vitamins/c", True),
                calcium=text("minerals/ca", True), iron=text("minerals/fe", True)))
    return out


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_flatten_pets(spark, folder):
    got = sorted(tuple(r[:6]) for r in flatten.flatten_pet_documents(spark, folder).collect())
    want = sorted(p[:6] for p in _pets(folder))
    assert got == want


def test_pet_species_food_counts(spark, folder):
    counts = {}
    for p in _pets(folder):
        for f in p[6] or []:
            if f is not None:
                counts[(p[2], f)] = counts.get((p[2], f), 0) + 1
    got = {(r.species, r.food): r.pets for r in flatten.pet_species_food_counts(spark, folder).collect()}
    assert got == counts


FOOD_COLUMNS = ["doc_id", "food_index", "food_name", "manufacturer", "serving_size", "calories_total",
                "calories_fat", "total_fat", "saturated_fat", "cholesterol", "sodium", "carb", "fiber",
                "protein", "vitamin_a", "vitamin_c", "calcium", "iron"]


def test_flatten_foods(spark, folder):
    got = sorted(tuple(r[c] for c in FOOD_COLUMNS)
                 for r in flatten.flatten_food_documents(spark, folder).collect())
    want = sorted(tuple(f[c] for c in FOOD_COLUMNS) for f in _foods(folder))
    assert got == want


def test_flatten_foods_detailed(spark, folder):
    got = sorted(tuple(r) for r in flatten.flatten_food_detailed_units(spark, folder).collect())
    want = []
    for f in _foods(folder):
        s = f["serving_size"]
        with_units = None if s is None else (s if f["units"] is None else f"{s} {f['units']}")
        want.append((f["doc_id"], f["food_index"], f["food_name"], f["manufacturer"], with_units,
                     f["calories_total"] or 0, f["calories_fat"] or 0))
    assert got == sorted(want)


def test_food_reconcile_and_first_names(spark, folder):
    foods = _foods(folder)
    per_doc = {d["doc_id"]: [] for d in _docs(folder, "food_docs")}
    for f in foods:
        per_doc[f["doc_id"]].append(f)
    rec = {r.doc_id: (r.food_elements, r.flattened_rows, r.matches)
           for r in flatten.food_element_reconcile_report(spark, folder).collect()}
    assert rec == {k: (len(v), len(v), True) for k, v in per_doc.items()}
    first = {r.doc_id: (r.first_food_name, r.foods)
             for r in flatten.food_first_name_per_document(spark, folder).collect()}
    assert first == {k: (v[0]["food_name"] if v else None, len(v)) for k, v in per_doc.items()}


def test_food_preview_and_ranking(spark, folder):
    foods = _foods(folder)
    order = sorted(foods, key=lambda f: (f["food_name"] is None, f["food_name"] or "",
                                         f["doc_id"], f["food_index"]))
    got = [tuple(r) for r in flatten.food_preview_top3(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, f["doc_id"], f["food_index"], f["food_name"]) for i, f in enumerate(order[:3])]
    ranked = {}
    for f in sorted((f for f in foods if f["calories_total"] is not None),
                    key=lambda f: (-f["calories_total"], f["doc_id"], f["food_index"])):
        ranked.setdefault(f["manufacturer"], []).append(f)
    want = sorted((m, i + 1, f["doc_id"], f["food_index"], f["food_name"], f["calories_total"])
                  for m, fs in ranked.items() for i, f in enumerate(fs[:5]))
    got = sorted(tuple(r) for r in flatten.food_calorie_top5(spark, folder).collect())
    assert got == want


def _players(folder):
    out = []
    for d in _docs(folder, "roster_docs"):
        for p in json.loads(d["json_text"]).get("players") or []:
            goals = p.get("goals")
            out.append((d["doc_id"], p.get("id"), p.get("name"), p.get("country"), p.get("age"),
                        p.get("position"), goals, p.get("achievements"),
                        None if goals is None else sum(g or 0 for g in goals)))
    return out


def test_flatten_roster_and_leaders(spark, folder):
    got = sorted(tuple(r) for r in flatten.flatten_roster_players(spark, folder).collect())
    assert got == sorted(_players(folder))
    ranked = {}
    for p in sorted((p for p in _players(folder) if p[8] is not None), key=lambda p: (-p[8], p[1])):
        ranked.setdefault(p[3], []).append(p)
    want = sorted((c, i + 1, p[1], p[2], p[8]) for c, ps in ranked.items() for i, p in enumerate(ps[:3]))
    assert sorted(tuple(r) for r in flatten.roster_goal_top3(spark, folder).collect()) == want


def test_flatten_row_counts(spark, folder):
    got = {r.table_name: r.row_count for r in flatten.flatten_row_counts(spark, folder).collect()}
    assert got == {"flat_pets": len(_pets(folder)), "flat_foods": len(_foods(folder))}


def test_roster_files_round_trip(spark, folder, tmp_path):
    """Each roster document written as its own pretty-printed file reads back to the same players."""
    docs = _docs(folder, "roster_docs")
    for d in docs:
        (tmp_path / f"roster_{d['doc_id']}.json").write_text(d["json_text"], encoding="utf-8")
    got = sorted(tuple(r)[1:] for r in flatten.roster_players_from_files(spark, str(tmp_path)).collect())
    assert got == sorted(p[1:] for p in _players(folder))


def test_xml_file_reader_matches_column_parse(spark, folder, tmp_path):
    """Food documents written as XML files read back, per food element, as the column parse does."""
    from quarry.sources import schemas
    from quarry.sources.tables import read_xml_elements

    docs = _docs(folder, "food_docs")
    for d in docs:
        (tmp_path / f"food_{d['doc_id']}.xml").write_text(d["xml_data"], encoding="utf-8")
    rows = read_xml_elements(spark, str(tmp_path), "food", schemas.FOOD_ELEMENT)
    got = sorted((r["name"], r["mfr"]) for r in rows.collect())
    want = sorted((f["food_name"], f["manufacturer"]) for f in _foods(folder))
    assert got == want
