"""Score pending reviews by their likelihood of rejection.

Learns from reviews that moderators already decided (approved = 0,
rejected = 1) with a Spark ML pipeline: moderation flags, rating and text
length are numeric features and a logistic regression is fitted with
distributed gradient steps.  Rejected reviews are rarer than approved ones,
so each class is weighted by its inverse frequency.  The fitted pipeline
then scores every pending review.

Review words can be added (``text=True``): the text is tokenised and hashed
into a fixed-width term vector (``HashingTF``: no vocabulary collected on the
driver, width independent of data size) and IDF-weighted.  On held-out
moderated reviews the words lowered the ranking quality, so they are off by
default.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedupe import last_per_key
from quarry.plans import collections as coll
from quarry.sources.tables import read_table

FLAG_VALUES = ("contains_images", "contains_links", "toxicity_suspected")
DECIDED = ("approved", "rejected")
PENDING = "pending"
TEXT_FEATURES = 1 << 16


def review_features(reviews: DataFrame) -> DataFrame:
    """Numeric and text columns the model reads; null text counts as empty."""
    cols = [F.coalesce(F.array_contains("flags", f), F.lit(False)).cast("double").alias(f"flag_{f}")
            for f in FLAG_VALUES]
    return reviews.select(
        "review_id", "object_id", "moderation_status",
        F.coalesce("review_text", F.lit("")).alias("text"),
        F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("rating_value"),
        F.col("rating").isNull().cast("double").alias("rating_missing"),
        F.log1p(F.char_length(F.coalesce("review_text", F.lit("")))).alias("log_chars"),
        *cols,
        (F.col("moderation_status") == "rejected").cast("double").alias("label"))


NUMERIC_FEATURES = ["rating_value", "rating_missing", "log_chars", *[f"flag_{f}" for f in FLAG_VALUES]]


def _pipeline(text: bool = False) -> Pipeline:
    stages, inputs = [], list(NUMERIC_FEATURES)
    if text:
        stages = [RegexTokenizer(inputCol="text", outputCol="tokens", pattern="\\W+", minTokenLength=2),
                  HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES),
                  IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)]
        inputs = ["tfidf", *inputs]
    return Pipeline(stages=[
        *stages,
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=50, regParam=0.01, elasticNetParam=0.0),
    ])


def with_class_weights(decided: DataFrame) -> DataFrame:
    """Weight each class by n / (2 * class size) so both classes count equally."""
    counts = {r["label"]: r["n"] for r in decided.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = {k: n / (2.0 * v) for k, v in counts.items()}
    return decided.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(w.get(1.0, 1.0)))
                              .otherwise(F.lit(w.get(0.0, 1.0))))


def fit(decided: DataFrame, text: bool = False) -> PipelineModel:
    return _pipeline(text).fit(with_class_weights(decided))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select("review_id", "object_id", p.alias("rejection_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_rejected"))


def rejection_scores(reviews: DataFrame, text: bool = False) -> DataFrame:
    """Fit on decided reviews, score pending ones."""
    feats = review_features(reviews)
    model = fit(feats.where(F.col("moderation_status").isin(*DECIDED)), text)
    return score(model, feats.where(F.col("moderation_status") == PENDING))


def review_rejection_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    # A review decided in a later landing is a decided one.
    latest = last_per_key(read_table(spark, sf_dir, "review_docs").drop("landed_at"), ["review_id"], "doc_seq")
    reviews = coll.reviews(latest,
                           extra=["review_text", "rating", "moderation_status", "flags"])
    return rejection_scores(reviews)
