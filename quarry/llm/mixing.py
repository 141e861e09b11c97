"""Mixing sources to target weights: capped water-filling over each source's words.

Sources share a budget of words by weight.  A source that would be repeated
more than ``max_epochs`` times is clamped there and what it leaves is shared by
weight among the others, until no source is above its limit.  Each source then
gives whole repetitions of all its documents and, for the rest of its target, one
further repetition of documents taken in a seeded random order.  The plan counts
only the missing words of the document that crosses the target, so a source meets
its target to the word; the written mix has that document whole or leaves it out,
whichever is nearer to the target.

Everything is built-in DataFrame functions.  Documents are never shuffled by
source: a source is cut into seeded slots, slot totals decide which slots are
taken whole, and only the one slot per source that crosses the target is put in
order row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
SLOTS = 4096
MIXING = ("size", "source_size", "target", "taken", "copies")


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget_share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words of every source by capped water-filling.

    ``sizes`` has one row per source: ``source``, ``source_size``, ``weight``
    (above 0).  A source is clamped if, filled up to the level at which it
    reaches its limit, all sources together stay within the budget; the rest
    share what is left by weight.  The windows run over one row per source.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    by_need = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source"))
    below = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (sizes.withColumn("_limit", limit)
              .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(budget_share))
              .withColumn("_clamped", F.coalesce(F.sum("_limit").over(below), F.lit(0.0))
                          + F.col("_limit") / F.col("weight") * F.sum("weight").over(onwards)
                          <= F.col("_budget")))
    rest = F.sum(F.when(~F.col("_clamped"), F.col("weight"))).over(everything)
    left = F.col("_budget") - F.coalesce(
        F.sum(F.when(F.col("_clamped"), F.col("_limit"))).over(everything), F.lit(0.0))
    return filled.select("source", "source_size",
                         F.when(F.col("_clamped"), F.col("_limit"))
                         .otherwise(F.least("_limit", left * F.col("weight") / rest)).alias("target"))


def ranked_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(turn, F.pmod(rank, F.lit(len(weights)))))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = SHARE,
                max_epochs: int = MAX_EPOCHS, seed: int = 17, slots: int = SLOTS) -> DataFrame:
    """All rows and columns of ``docs`` plus ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    ``taken`` is the number of words that the mix takes from the document, repeats
    counted, and ``copies`` how often the written mix has the whole document: a part of at
    least half counts as a copy.  Documents without words take 0 words, and are copied like
    the documents around them in their source's random order.  Null sources form one source;
    a source without words has the target 0 and is copied once.  Rows that repeat an id are documents of
    their own.  The same input gives the same mix.
    """
    docs = docs.drop(*MIXING)
    sized = docs.withColumn("size", word_count()).withColumn(
        "_slot", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(slots)).cast("int"))
    per_slot = sized.groupBy("source", "_slot").agg(F.sum("size").alias("_slot_size"))
    totals = per_slot.groupBy("source").agg(F.sum("_slot_size").alias("source_size"))
    targets = source_targets(ranked_weights(totals, weights), budget_share, max_epochs)

    # Whole repetitions of everything, then `_extra` words from slots in order.
    size = F.greatest(F.col("source_size"), F.lit(1))
    plan = (per_slot.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
            .select("s.*", "source_size", "target")
            .withColumn("_whole", F.floor(F.col("target") / size))
            .withColumn("_extra", F.round(F.col("target")).cast("long") - F.col("_whole") * F.col("source_size"))
            .withColumn("_before", F.sum("_slot_size").over(
                Window.partitionBy("source").orderBy("_slot")) - F.col("_slot_size"))
            .withColumn("_left", F.greatest(F.col("_extra") - F.col("_before"), F.lit(0)))
            .select(F.col("source").alias("_source"), F.col("_slot").alias("_slot_no"), "source_size",
                    "target", "_whole", "_left", "_slot_size"))
    planned = sized.join(plan, F.expr("source <=> _source and _slot = _slot_no"))
    crossing = (F.col("_left") > 0) & (F.col("_left") < F.col("_slot_size"))
    inside = Window.partitionBy("source", "_slot").orderBy(
        F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    ordered = planned.where(crossing).withColumn("_left", F.greatest(F.lit(0), F.col("_left") - (
        F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))))
    further = (F.col("_left") > 0) & (2 * F.col("_more") >= F.col("size"))
    return planned.where(~crossing).unionByName(ordered).withColumn("_more", F.least("size", "_left")).select(
        *[docs[c] for c in docs.columns], "size", "source_size", "target",
        (F.col("_whole") * F.col("size") + F.col("_more")).alias("taken"),
        F.when(F.col("source_size") == 0, 1).otherwise(F.col("_whole") + further.cast("int")).cast("int").alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Write the mix out: every document, whole, as often as ``copies`` says, without the mixing columns."""
    return (mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(*[c for c in mixed.columns if c not in MIXING]))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that every document gives to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
