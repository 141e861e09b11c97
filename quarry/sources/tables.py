"""Readers for the landed input tables.

Every reader declares its schema, so absent fields become NULL columns and
only the selected columns are read from Parquet (column pruning reaches the
scan).  A missing source raises ``FileNotFoundError`` instead of producing an
empty result.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import apply_session_settings
from quarry.sources import schemas


def table_location(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet at ``path``; a missing path raises ``FileNotFoundError``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise FileNotFoundError(path) from err
        raise


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema.

    Pins the session zone to UTC first: landed text without an offset means
    UTC and every report date and hour is a UTC one.
    """
    apply_session_settings(spark)
    return landed_names(read_parquet(spark, table_location(folder, name), schemas.both_versions(name)), name)


def landed_names(docs: DataFrame, name: str) -> DataFrame:
    """Documents of both versions with newer field names brought under the landed ones."""
    for new, old in schemas.RENAMED_FIELDS.get(name, {}).items():
        docs = docs.withColumn(old, F.coalesce(old, new)).drop(new)
    return docs


def scan_order() -> Column:
    """Position of each row in file order: (file path, row index in file).

    Taken from the Parquet scan metadata, so it is stable across retries and
    needs no single-partition numbering.
    """
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))



def read_json_documents(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a JSON-lines export of a document collection with its declared schema.

    The schema omits the store's internal ``_id``; absent keys read as NULL.
    """
    return landed_names(spark.read.schema(schemas.both_versions(name)).json(path), name)


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a sensor CSV export (header, original column names) with a declared schema."""
    raw = (spark.read.option("header", True).schema(schemas.SENSOR_CSV).csv(path))
    return raw.withColumnsRenamed({"room_id/id": "room_id", "out/in": "out_in"})


def read_multiline_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON files that each hold one (possibly pretty-printed) document."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)


def read_xml_elements(spark: SparkSession, path: str, row_tag: str, schema: StructType) -> DataFrame:
    """Read XML files as one row per ``row_tag`` element, leaves as declared in ``schema``.

    Surrounding blanks in element text are kept and malformed files fail the read.
    """
    return (spark.read.format("xml").schema(schema).option("rowTag", row_tag)
            .option("ignoreSurroundingSpaces", "false").option("mode", "FAILFAST").load(path))
