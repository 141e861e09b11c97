"""Corpus pipeline: from landed documents to shuffled training shards.

Five stages, each of which works on everything that the one before it kept: drop documents of
low quality, keep one document of each group of near duplicates, drop documents with
benchmark passages, mix the sources to their target weights, and deal the result out to shards.
A stage's result is written as Parquet and read again by the next one, so a failed run can
go on from its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_benchmark_passages
from quarry.llm.jaccard import similar_documents
from quarry.llm.mixing import mix_sources, repeat_documents
from quarry.llm.quality import THRESHOLD, fit_quality, score_quality
from quarry.llm.sharding import shard_documents
from quarry.operators.rank import row_number_global
from quarry.session import run_folder
from quarry.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    net = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, net).where(F.col("quality_score") >= THRESHOLD).drop("quality_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows that repeat an id are documents of their own if their texts differ, and count once
    if not.  Rows without an id are in no group and stay.
    """
    known = docs.where("doc_id is not null").withColumn("_row", F.col("doc_id"))
    if not known.groupBy("doc_id").count().where("count > 1").isEmpty():
        known = row_number_global(known.dropDuplicates(["doc_id", "text"]).drop("_row"),
                                  [F.col("doc_id"), F.col("text")], "_row")
    groups = similar_documents(known.select(F.col("_row").alias("doc_id"), "text"))
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return known.join(later, "_row", "left_anti").select(*docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    marked = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return marked.where(F.size("hit_items") == 0).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has its target number of words."""
    return repeat_documents(mix_sources(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows in random order, each with its shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the stages' results lie below the warehouse."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
