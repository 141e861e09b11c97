"""Flatten nested JSON and XML documents into typed rows.

Documents are parsed with declared schemas (``from_json`` / ``from_xml`` in
FAILFAST mode, so malformed input fails the job instead of silently yielding
nothing) and their arrays turned into rows with generators (``inline``,
``posexplode``).  Each document is parsed independently inside the scan's
tasks: no shuffle is needed to flatten.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.times import instant
from quarry.operators.rank import top_k_per_group
from quarry.session import warehouse_root
from quarry.sinks import tables
from quarry.sources import schemas
from quarry.sources.tables import read_multiline_json, read_table

JSON_OPTIONS = {"mode": "FAILFAST"}
# Keep blanks around element text (a trailing blank in a name is data) and
# fail on malformed documents.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}


def strict_int(text: Column, what: str) -> Column:
    """Text (blanks allowed around it) to int; any non-integer text fails the job."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("int")
    return (F.when(trimmed.isNotNull() & value.isNull(),
                   F.raise_error(F.concat(F.lit(f"not an integer {what}: "), trimmed).cast("string")))
            .otherwise(value))


def _run_ts(run_ts: datetime | None) -> Column:
    return instant(run_ts) if run_ts is not None else F.current_timestamp()


# ---------------------------------------------------------------- pets (JSON)

def pets(docs: DataFrame, json_col: str = "json_data") -> DataFrame:
    """One row per element of each document's ``pets`` array (raw struct fields)."""
    parsed = docs.select("doc_id", F.from_json(json_col, schemas.PET_DOCUMENT, JSON_OPTIONS).alias("d"))
    return parsed.select("doc_id", F.inline("d.pets"))


def flatten_pets(docs: DataFrame, run_ts: datetime | None = None,
                 json_col: str = "json_data") -> DataFrame:
    """Typed flat pets: fav_foods joined with ', ' (NULL elements skipped)."""
    return pets(docs, json_col).select(
        "doc_id", "name", "species",
        F.array_join("favFoods", ", ").alias("fav_foods"),
        strict_int(F.col("birthYear"), "birthYear").alias("birth_year"),
        "photo",
        _run_ts(run_ts).alias("processed_at"))


def pet_food_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each favourite food per species (repeats count)."""
    foods = pets(docs).select("species", F.explode("favFoods").alias("food")).where(
        F.col("food").isNotNull())
    return foods.groupBy("species", "food").agg(F.count(F.lit(1)).alias("pets"))


# --------------------------------------------------------------- foods (XML)

def food_elements(docs: DataFrame, xml_col: str = "xml_data") -> DataFrame:
    """One row per ``food`` child of root ``nutrition`` with its 1-based index."""
    parsed = docs.select("doc_id", F.from_xml(xml_col, schemas.NUTRITION_DOCUMENT, XML_OPTIONS).alias("d"))
    exploded = parsed.select("doc_id", F.posexplode("d.food").alias("pos", "f"))
    return exploded.select("doc_id", (F.col("pos") + 1).cast("int").alias("food_index"), "f")


def _zero_if_blank(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("0"))


def flatten_foods(docs: DataFrame, run_ts: datetime | None = None,
                  xml_col: str = "xml_data") -> DataFrame:
    """Sixteen nutrition fields per food; empty calorie attributes give NULL."""
    f = F.col("f")
    return food_elements(docs, xml_col).select(
        "doc_id", "food_index",
        f["name"].alias("food_name"),
        f["mfr"].alias("manufacturer"),
        f["serving"]["_VALUE"].alias("serving_size"),
        strict_int(F.nullif(f["calories"]["_total"], F.lit("")), "calories total").alias("calories_total"),
        strict_int(F.nullif(f["calories"]["_fat"], F.lit("")), "calories fat").alias("calories_fat"),
        f["total-fat"].alias("total_fat"),
        f["saturated-fat"].alias("saturated_fat"),
        f["cholesterol"].alias("cholesterol"),
        f["sodium"].alias("sodium"),
        f["carb"].alias("carb"),
        f["fiber"].alias("fiber"),
        f["protein"].alias("protein"),
        _zero_if_blank(f["vitamins"]["a"]).alias("vitamin_a"),
        _zero_if_blank(f["vitamins"]["c"]).alias("vitamin_c"),
        _zero_if_blank(f["minerals"]["ca"]).alias("calcium"),
        _zero_if_blank(f["minerals"]["fe"]).alias("iron"),
        _run_ts(run_ts).alias("processed_at"))


def flatten_foods_detailed(docs: DataFrame, xml_col: str = "xml_data") -> DataFrame:
    """Earlier detailed form: serving text plus its units, missing calories as 0."""
    f = F.col("f")
    value, units = f["serving"]["_VALUE"], f["serving"]["_units"]
    with_units = F.when(units.isNull(), value).otherwise(F.concat(value, F.lit(" "), units))
    return food_elements(docs, xml_col).select(
        "doc_id", "food_index",
        f["name"].alias("food_name"),
        f["mfr"].alias("manufacturer"),
        with_units.alias("serving_with_units"),
        strict_int(_zero_if_blank(f["calories"]["_total"]), "calories total").alias("calories_total"),
        strict_int(_zero_if_blank(f["calories"]["_fat"]), "calories fat").alias("calories_fat"))


def food_counts_per_document(docs: DataFrame, xml_col: str = "xml_data") -> DataFrame:
    """Per document: food elements counted in the parsed tree, and its first food's name."""
    parsed = docs.select("doc_id", F.from_xml(xml_col, schemas.NUTRITION_DOCUMENT, XML_OPTIONS).alias("d"))
    foods = F.col("d.food")
    return parsed.select(
        "doc_id",
        F.coalesce(F.size(foods), F.lit(0)).cast("int").alias("food_elements"),
        F.get(foods, 0)["name"].alias("first_food_name"))


def food_element_reconcile(docs: DataFrame) -> DataFrame:
    """Food elements per document against the rows the flattening produced."""
    counts = food_counts_per_document(docs).select("doc_id", "food_elements")
    rows = food_elements(docs).groupBy("doc_id").agg(F.count(F.lit(1)).cast("int").alias("flattened_rows"))
    out = counts.join(rows, "doc_id", "left").select(
        "doc_id", "food_elements",
        F.coalesce("flattened_rows", F.lit(0)).cast("int").alias("flattened_rows"))
    return out.withColumn("matches", F.col("food_elements") == F.col("flattened_rows"))


def food_first_names(docs: DataFrame) -> DataFrame:
    counts = food_counts_per_document(docs)
    return counts.select("doc_id", "first_food_name", F.col("food_elements").alias("foods"))


def food_preview(flat: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` flat foods by name (code-point order), doc_id, food_index."""
    order = [F.col("food_name").asc_nulls_last(), F.col("doc_id").asc_nulls_last(),
             F.col("food_index").asc_nulls_last()]
    top = flat.select("doc_id", "food_index", "food_name").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "doc_id", "food_index", "food_name")


def food_calorie_ranking(flat: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` foods by total calories per manufacturer (ties: doc_id, food_index)."""
    order = [F.desc("calories_total"), F.asc("doc_id"), F.asc("food_index")]
    rows = (flat.where(F.col("calories_total").isNotNull())
            .select("manufacturer", "doc_id", "food_index", "food_name", "calories_total"))
    ranked = top_k_per_group(rows, ["manufacturer"], order, k, ["doc_id", "food_index"])
    return ranked.select("manufacturer", "rank", "doc_id", "food_index", "food_name", "calories_total")


# ------------------------------------------------------------ rosters (JSON)

def flatten_roster(docs: DataFrame, json_col: str = "json_text") -> DataFrame:
    """One typed row per player of each multi-line roster document."""
    parsed = docs.select("doc_id", F.from_json(json_col, schemas.ROSTER_DOCUMENT, JSON_OPTIONS).alias("d"))
    players = parsed.select("doc_id", F.inline("d.players"))
    total = F.aggregate("goals", F.lit(0).cast("long"),
                        lambda acc, g: acc + F.coalesce(g, F.lit(0)).cast("long"))
    return players.select(
        "doc_id", F.col("id").alias("player_id"), "name", "country", "age",
        "position", "goals", "achievements",
        F.when(F.col("goals").isNotNull(), total).alias("goals_total"))


def roster_players_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Players of roster documents stored as multi-line JSON files (one document
    per file), typed as ``flatten_roster``; ``doc_id`` is the file's path."""
    docs = read_multiline_json(spark, path, schemas.ROSTER_DOCUMENT)
    players = docs.select(F.col("_metadata.file_path").alias("doc_id"), F.inline("players"))
    total = F.aggregate("goals", F.lit(0).cast("long"),
                        lambda acc, g: acc + F.coalesce(g, F.lit(0)).cast("long"))
    return players.select(
        "doc_id", F.col("id").alias("player_id"), "name", "country", "age",
        "position", "goals", "achievements",
        F.when(F.col("goals").isNotNull(), total).alias("goals_total"))


def roster_goal_leaders(players: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` players per country by total goals (ties: lower player_id)."""
    order = [F.desc("goals_total"), F.asc("player_id")]
    rows = (players.where(F.col("goals_total").isNotNull())
            .select("country", "player_id", "name", "goals_total"))
    ranked = top_k_per_group(rows, ["country"], order, k, ["player_id"])
    return ranked.select("country", "rank", "player_id", "name", "goals_total")


# ------------------------------------------------------------------- jobs

FLAT_PETS_SCHEMA = "doc_id bigint, name string, species string, fav_foods string, birth_year int, photo string, processed_at timestamp"
FLAT_FOODS_COLUMNS = ["doc_id", "food_index", "food_name", "manufacturer", "serving_size",
                      "calories_total", "calories_fat", "total_fat", "saturated_fat",
                      "cholesterol", "sodium", "carb", "fiber", "protein", "vitamin_a",
                      "vitamin_c", "calcium", "iron", "processed_at"]


def write_flat_table(spark: SparkSession, flat: DataFrame, name: str, root: str) -> DataFrame:
    """Replace table ``name`` (located under ``root``) with ``flat``; return the table."""
    tables.ensure_table(spark, name, f"{root}/{name}", flat.schema)
    tables.replace_table(spark, flat, name)
    return tables.read_table(spark, name)


def flatten_pet_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten pet_docs and replace table flat_pets."""
    flat = flatten_pets(read_table(spark, sf_dir, "pet_docs"), datetime.now(timezone.utc).replace(tzinfo=None))
    return write_flat_table(spark, flat, "flat_pets", warehouse_root(spark))


def flatten_food_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten food_docs and replace table flat_foods."""
    flat = flatten_foods(read_table(spark, sf_dir, "food_docs"), datetime.now(timezone.utc).replace(tzinfo=None))
    return write_flat_table(spark, flat, "flat_foods", warehouse_root(spark))


def flatten_food_detailed_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flatten_foods_detailed(read_table(spark, sf_dir, "food_docs"))


def flatten_roster_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flatten_roster(read_table(spark, sf_dir, "roster_docs"))


def pet_species_food_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pet_food_counts(read_table(spark, sf_dir, "pet_docs"))


def food_element_reconcile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return food_element_reconcile(read_table(spark, sf_dir, "food_docs"))


def food_first_name_per_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    return food_first_names(read_table(spark, sf_dir, "food_docs"))


def food_preview_top3(spark: SparkSession, sf_dir: str) -> DataFrame:
    return food_preview(flatten_foods(read_table(spark, sf_dir, "food_docs")), 3)


def food_calorie_top5(spark: SparkSession, sf_dir: str) -> DataFrame:
    return food_calorie_ranking(flatten_foods(read_table(spark, sf_dir, "food_docs")), 5)


def roster_goal_top3(spark: SparkSession, sf_dir: str) -> DataFrame:
    return roster_goal_leaders(flatten_roster(read_table(spark, sf_dir, "roster_docs")), 3)


def flatten_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled row counts of the pet and food flattenings."""
    pet_rows = pets(read_table(spark, sf_dir, "pet_docs")).agg(F.count(F.lit(1)).alias("row_count"))
    food_rows = food_elements(read_table(spark, sf_dir, "food_docs")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return (pet_rows.select(F.lit("flat_pets").alias("table_name"), "row_count")
            .unionByName(food_rows.select(F.lit("flat_foods").alias("table_name"), "row_count")))


# ---------------------------------------------- independent SQL (DuckDB)
# JSON documents read with DuckDB's JSON functions over the landed tables
# registered as views; XML has no counterpart there.

PET_SPECIES_FOOD_COUNTS_SQL = """
SELECT p->>'species' AS species, f AS food, count(*) AS pets
FROM pet_docs,
     unnest(coalesce(CAST(json_extract(json_data, '$.pets') AS JSON[]), [])) AS t(p),
     unnest(coalesce(TRY_CAST((p->'favFoods') AS VARCHAR[]), [])) AS u(f)
WHERE f IS NOT NULL
GROUP BY ALL"""

FLATTEN_ROSTER_PLAYERS_SQL = """
SELECT doc_id, CAST(pl->>'id' AS BIGINT) AS player_id, pl->>'name' AS name,
       pl->>'country' AS country, CAST(pl->>'age' AS INTEGER) AS age,
       CAST((pl->'position') AS VARCHAR[]) AS position, CAST((pl->'goals') AS INTEGER[]) AS goals,
       CAST((pl->'achievements') AS VARCHAR[]) AS achievements,
       CASE WHEN CAST((pl->'goals') AS INTEGER[]) IS NULL THEN NULL
            ELSE CAST(coalesce(list_sum(CAST((pl->'goals') AS INTEGER[])), 0) AS BIGINT) END AS goals_total
FROM roster_docs, unnest(CAST(json_extract(json_text, '$.players') AS JSON[])) AS t(pl)"""

ROSTER_GOAL_LEADERS_SQL = f"""
WITH p AS ({FLATTEN_ROSTER_PLAYERS_SQL}),
r AS (SELECT country, CAST(row_number() OVER (PARTITION BY country
                                             ORDER BY goals_total DESC, player_id) AS INTEGER) AS rank,
             player_id, name, goals_total
      FROM p WHERE goals_total IS NOT NULL)
SELECT * FROM r WHERE rank <= 3"""

# Food elements counted textually (opening <food> tags of the document);
# the jobs themselves parse the XML.
_FOOD_TAGS = r"len(regexp_extract_all(xml_data, '<food[\s>/]'))"

FLATTEN_ROW_COUNTS_SQL = f"""
SELECT 'flat_pets' AS table_name,
       CAST(coalesce(sum(coalesce(json_array_length(json_data, '$.pets'), 0)), 0) AS BIGINT) AS row_count
FROM pet_docs
UNION ALL
SELECT 'flat_foods', CAST(coalesce(sum({_FOOD_TAGS}), 0) AS BIGINT) FROM food_docs"""

FOOD_ELEMENT_RECONCILE_SQL = f"""
SELECT doc_id, CAST({_FOOD_TAGS} AS INTEGER) AS food_elements,
       CAST({_FOOD_TAGS} AS INTEGER) AS flattened_rows, TRUE AS matches
FROM food_docs"""

# First food's name taken textually, with the predefined XML entities decoded.
FOOD_FIRST_NAME_PER_DOCUMENT_SQL = r"""
SELECT doc_id,
  CASE WHEN len(regexp_extract_all(xml_data, '<food[\s>/]')) > 0 THEN
    replace(replace(replace(replace(replace(
      regexp_extract(xml_data, '<food[\s>/](?s:.*?)<name>((?s:.*?))</name>', 1),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END
    AS first_food_name,
  CAST(len(regexp_extract_all(xml_data, '<food[\s>/]')) AS INTEGER) AS foods
FROM food_docs"""

# Food elements as text blocks, one row per <food> child with its 1-based
# index; fields are read from each block and entities decoded.
_FOOD_BLOCKS = r"""
foods AS (
  SELECT doc_id, CAST(i AS INTEGER) AS food_index, blocks[i] AS f
  FROM (SELECT doc_id, regexp_extract_all(xml_data, '<food[\s>](?s:.*?)</food>') AS blocks
        FROM food_docs),
       generate_series(1, len(blocks)) AS t(i))"""


def _decoded(text: str) -> str:
    return (f"replace(replace(replace(replace(replace({text}, '&lt;', '<'), '&gt;', '>'), "
            f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')")


def _element(tag: str) -> str:
    return _decoded(f"regexp_extract(f, '<{tag}>((?s:.*?))</{tag}>', 1)")


def _attribute(tag: str, name: str) -> str:
    return f"""nullif(trim(regexp_extract(f, '<{tag}[^>]*{name}="([^"]*)"', 1)), '')"""


_SERVING_TEXT = r"regexp_extract(f, '<serving[^>]*>((?s:.*?))</serving>', 1)"

FLATTEN_FOOD_DETAILED_UNITS_SQL = f"""
WITH {_FOOD_BLOCKS}
SELECT doc_id, food_index, {_element('name')} AS food_name, {_element('mfr')} AS manufacturer,
  CASE WHEN NOT regexp_matches(f, '<serving[\\s>]') THEN NULL
       WHEN regexp_matches(f, '<serving[^>]*units="') THEN
         {_SERVING_TEXT} || ' ' || regexp_extract(f, '<serving[^>]*units="([^"]*)"', 1)
       ELSE {_SERVING_TEXT} END AS serving_with_units,
  CAST(coalesce({_attribute('calories', 'total')}, '0') AS INTEGER) AS calories_total,
  CAST(coalesce({_attribute('calories', 'fat')}, '0') AS INTEGER) AS calories_fat
FROM foods"""

_FLAT_FOODS = f"""{_FOOD_BLOCKS},
flat AS (SELECT doc_id, food_index, {_element('name')} AS food_name,
                {_element('mfr')} AS manufacturer,
                CAST({_attribute('calories', 'total')} AS INTEGER) AS calories_total
         FROM foods)"""

FOOD_PREVIEW_TOP3_SQL = f"""
WITH {_FLAT_FOODS}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY food_name ASC NULLS LAST, doc_id, food_index) AS INTEGER)
           AS rank, doc_id, food_index, food_name
  FROM flat)
WHERE rank <= 3"""

FOOD_CALORIE_RANKING_SQL = f"""
WITH {_FLAT_FOODS}
SELECT * FROM (
  SELECT manufacturer,
         CAST(row_number() OVER (PARTITION BY manufacturer
                                 ORDER BY calories_total DESC, doc_id, food_index) AS INTEGER) AS rank,
         doc_id, food_index, food_name, calories_total
  FROM flat WHERE calories_total IS NOT NULL)
WHERE rank <= 5"""
