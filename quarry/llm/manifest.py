"""Merkle manifest: one digest for a whole dataset, and a proof for every row.

Every row is a leaf.  The leaves of a group form a tree in the order of their ids, the trees' roots
form one tree above them.  Nodes are worked through in the order of their labels (level, place), as
in time-forward processing: a node takes its children's digests out of a priority queue and puts its
own in for its parent.  The queue is external: the nodes of ``BLOCK_LEVELS`` levels are one task's
block with a heap of its own, and what blocks send upwards is a table that Spark deals out by the
receiving block.  A sweep in reverse order hands every node the proof of its parent, so leaves
end up with theirs.  A block's size is fixed, and the number of passes grows with the logarithm of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.rank import row_number_global
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

FANOUT = 2
BLOCK_LEVELS = 10
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
PROOF_TYPE = "array<struct<before: string, after: string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of column values, each with its length in bytes before it; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def folded(proof: str | Column, leaf: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def levels_above(size: int, fanout: int = FANOUT, most: int = BLOCK_LEVELS) -> int:
    """Levels from ``size`` nodes up to a single one, ``most`` at the utmost."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // fanout), levels + 1
    return levels


def node_digests(digests: list[str], levels: int, fanout: int = FANOUT) -> dict[tuple[int, int], str]:
    """Digests of all nodes over ``digests`` by label (level, place), in the order of labels."""
    queue = [(0, place, 0, digest) for place, digest in enumerate(digests)]  # in order, so a heap
    found = {}
    while queue:
        level, place = queue[0][:2]
        sent = []
        while queue and queue[0][:2] == (level, place):
            sent.append(heappop(queue)[3])
        digest = found[level, place] = sent[0] if level == 0 else sha256("".join(sent).encode()).hexdigest()
        if level < levels:
            heappush(queue, (level + 1, place // fanout, place % fanout, digest))
    return found


def node_proofs(found: dict[tuple[int, int], str], levels: int, above: list[tuple[str, str]],
                fanout: int = FANOUT) -> list[list[tuple[str, str]]]:
    """For every leaf of a block: digests before and after the node at each level, up to the root."""
    proofs = {}
    for level, place in reversed(found):
        if level == levels:
            proofs[level, place] = above
            continue
        first = place - place % fanout
        before = "".join(found[level, k] for k in range(first, place))
        after = "".join(found.get((level, k), "") for k in range(place + 1, first + fanout))
        proofs[level, place] = [(before, after), *proofs[level + 1, place // fanout]]
    return [proofs[0, k] for k in range(sum(level == 0 for level, _ in found))]


def climb(nodes: DataFrame, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every pass, and (tree, digest) of every root.

    ``nodes``: tree, place (from 0), size (leaves of the tree), digest, row (anything).
    """
    span = fanout ** block_levels
    most = nodes.agg(F.max("size")).first()[0] or 0

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_pylist()
            tops = [list(node_digests(d, levels_above(s, fanout, block_levels), fanout).values())[-1]
                    for d, s in zip(batch.column("digests").to_pylist(), size, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("block"), pa.array([-(-s // span) for s in size], pa.int64()),
                 pa.array(tops, pa.string())], names=["tree", "place", "size", "digest"])

    passes = []
    while True:
        held = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
        blocks = (nodes.groupBy("tree", "size", F.expr(f"place div {span}").alias("block")).agg(held.alias("held"))
                  .select("tree", "size", "block", F.col("held.digest").alias("digests"), F.col("held.row").alias("rows"))
                  .checkpoint())
        passes.append(blocks)
        nodes = blocks.select("tree", "block", "size", "digests").mapInArrow(
            top, "tree long, place long, size long, digest string")
        if most <= span:
            return passes, nodes.select("tree", "digest")
        most = -(-most // span)
        nodes = nodes.withColumn("row", F.lit(None).cast("string"))


def deliver(passes: list[DataFrame], above: DataFrame, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(row, subroot, proof) of every leaf; ``above`` has (tree, subroot, proof) of every tree's root."""
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one = batch.slice(k, 1)
                levels = levels_above(one.column("size")[0].as_py(), fanout, block_levels)
                path = [(s["before"], s["after"]) for s in one.column("above")[0].as_py()]
                proofs = node_proofs(node_digests(one.column("digests")[0].as_py(), levels, fanout), levels, path, fanout)
                steps = [s for p in proofs for s in p]
                ends = [0]
                for p in proofs:
                    ends.append(ends[-1] + len(p))
                flat = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)],
                                                  fields=list(PROOF.value_type))
                yield pa.RecordBatch.from_arrays(
                    [one.column("tree"), one.column("subroot"), one.column("block"), one.column("rows"),
                     pa.ListArray.from_arrays(pa.array([0, len(proofs)], pa.int32()),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat))],
                    names=["tree", "subroot", "block", "rows", "proofs"])

    above = above.select("tree", "subroot", F.lit(0).cast("long").alias("block"), F.col("proof").alias("above"))
    for k, blocks in enumerate(reversed(passes)):
        row_type = blocks.schema["rows"].dataType.simpleString()
        swept = (blocks.join(above, ["tree", "block"])
                 .mapInArrow(sweep, f"tree long, subroot string, block long, rows {row_type}, proofs array<{PROOF_TYPE}>"))
        pairs = swept.select("tree", "subroot", "block", F.posexplode(F.arrays_zip("rows", "proofs")).alias("at", "leaf"))
        if k == len(passes) - 1:
            return pairs.select(F.col("leaf.rows").alias("row"), "subroot", F.col("leaf.proofs").alias("proof"))
        place = F.col("block") * F.lit(fanout ** block_levels) + F.col("at")
        above = pairs.select("tree", "subroot", place.alias("block"), F.col("leaf.proofs").alias("above"))


def build_manifest(leaves: DataFrame, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """All rows of ``leaves`` with the ``subroot`` of their group, the ``root`` of all, and their ``proof``.

    ``leaves``: doc_id, lang (the group), leaf (digest of the row), and any other columns; those named like
    a result are replaced.  A proof lists, from the leaf up to the root, the digests before and after the
    node among its siblings.  A group's leaves are in the order of ids, nulls first; rows that share an id are
    ordered by digest.  A null group is a group and comes first.  A group of one row has that leaf as its root.
    No rows give no rows.
    """
    checkpoint_root(leaves.sparkSession)
    leaves = leaves.drop("subroot", "root", "proof")
    columns = leaves.columns
    ordered = row_number_global(leaves.select("lang", "doc_id", "leaf", F.struct(*columns).alias("row")),
                                [F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("leaf")], "at")
    trees = ordered.groupBy("lang").agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    placed = ordered.alias("o").join(trees.alias("t"), F.expr("o.lang <=> t.lang"))
    passes, subroots = climb(placed.select("tree", (F.col("at") - F.col("tree")).alias("place"), "size",
                                           F.col("leaf").alias("digest"), "row"), fanout, block_levels)

    ranked = row_number_global(subroots, [F.asc("tree")], "at")
    upper, root = climb(ranked.select(F.lit(0).cast("long").alias("tree"), (F.col("at") - 1).alias("place"),
                                      F.lit(ranked.count()).cast("long").alias("size"), "digest",
                                      F.struct("tree", F.col("digest").alias("subroot")).alias("row")), fanout, block_levels)
    top = root.first()
    start = root.select("tree", F.col("digest").alias("subroot"), F.array().cast(PROOF_TYPE).alias("proof"))
    paths = deliver(upper, start, fanout, block_levels).select("row.*", "proof")
    return (deliver(passes, paths, fanout, block_levels)
            .select("row.*", "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), "proof"))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which some character counts are one too high."""
    docs = read_table(spark, data_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = [F.col(c) + F.when(tampered, 1).otherwise(0) if c == "n_chars" else F.col(c) for c in LEAF_COLUMNS]
    checkpoint_root(spark)
    leaves = docs.select("doc_id", "lang", row_digest([F.col(c) for c in LEAF_COLUMNS]).alias("leaf"),
                         row_digest(claimed).alias("claimed")).checkpoint()
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return (build_manifest(leaves)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                    folded("proof", "claimed").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
