"""Ranked lexical search: the best documents for each item of a query set, by an exact integer score.

Documents are indexed once, in shards of bounded size.  A query meets a shard in two ways.  Its short posting
lists are taken term at a time: their scores are summed into accumulators.  From then on the
accumulators count as one list with one upper bound beside the long lists, which are taken
document at a time: while a document could still reach the best ``top`` through the lists
that are left, these may bring new documents; after that they are only looked up
for the documents still in the running, skipping all others.  The score to beat is carried from shard to shard.

Document frequencies, document count and total length are those of all documents, so scores
from all shards compare.  Queries are taken in blocks of bounded size, one at a time on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import expand, squeeze
from quarry.llm.decontaminate import ranges
from quarry.llm.text import LETTER_OR_DIGIT, slices, words_of
from quarry.operators.rank import top_k_per_group
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

TOP = 20
SHARD_BYTES = 4 << 20
QUERY_BYTES = 4 << 20  # text of the queries in one block
SHORT = 16  # a list is short if it has at most one document in so many of its shard


def count_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(term, text, times) of each distinct term of each text, by term and text, and the terms of each text."""
    words = words_of(texts, LETTER_OR_DIGIT)
    length = np.diff(words.first)
    order = np.argsort(words.hash, kind="stable")
    term, text = words.hash[order], np.repeat(np.arange(len(length)), length)[order]
    new = np.ones(len(order), bool)
    new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return term[first], text[first], np.diff(np.append(first, len(order))), length


def index_documents(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per shard: ids, number of documents with terms, number of terms, and the packed posting lists."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in slices(batches, "text", shard_bytes):
            parts, base = [], 0
            for part in slices(iter([shard]), "text"):
                term, text, times, length = count_terms(part.column("text"))
                parts.append((term, text + base, times, length))
                base += part.num_rows
            term, text, times, length = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(term, kind="stable")  # texts stay in order under each term
            lists, first = np.unique(term[order], return_index=True)
            packed = squeeze(lists, np.append(first, len(term)), text[order].astype(np.int32),
                             times[order].astype(np.int32), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.count_nonzero(length)], pa.int64()), pa.array([length.sum()], pa.int64()),
                 pa.array([packed], pa.binary())], names=["ids", "documents", "terms", "lists"])

    checkpoint_root(docs.sparkSession)
    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(index, "ids array<long>, documents long, terms long, lists binary").checkpoint())


class Shard:
    """Posting lists of one shard for the terms of a block of queries."""

    def __init__(self, packed: bytes, asked: np.ndarray):
        lists, first, self.doc, self.times, self.length = expand(packed, np.uint64, np.int64, np.int32, np.int32, np.int64)
        at = np.minimum(np.searchsorted(lists, asked), max(len(lists) - 1, 0))
        known = lists[at] == asked if len(lists) else np.zeros(len(asked), bool)
        self.first = np.where(known, first[at], 0)
        self.count = np.where(known, first[np.minimum(at + 1, len(lists))] - first[at], 0)

    def score_all(self, documents: int, terms: int) -> None:
        """Score every posting of the asked terms, without the terms' weights, and bound each list."""
        m = 75 + 25 * self.length * documents // terms
        self.score = 1_000_000_000 * self.times.astype(np.int64) // (1000 * self.times.astype(np.int64) + 12 * m[self.doc])
        some = np.flatnonzero(self.count)
        self.bound = np.zeros(len(self.count), np.int64)
        for k in some:
            self.bound[k] = self.score[self.first[k]:self.first[k] + self.count[k]].max()

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents, in order, with a score of ``least`` or more, and their scores."""
        held = self.count[terms] > 0
        terms, weights = terms[held], weights[held]
        short = self.count[terms] * SHORT <= len(self.length)
        sums = np.zeros(len(self.length), np.int64)
        some, count = terms[short], self.count[terms[short]]
        at = ranges(self.first[some], count)
        np.add.at(sums, self.doc[at], self.score[at] * np.repeat(weights[short], count))

        terms, weights = terms[~short], weights[~short]
        bounds = self.bound[terms] * weights
        order = np.argsort(-bounds, kind="stable")
        left, done = int(bounds.sum()), 0
        for k in order:  # lists that can bring new documents
            if left < least:
                break
            own = slice(self.first[terms[k]], self.first[terms[k]] + self.count[terms[k]])
            sums[self.doc[own]] += self.score[own] * weights[k]
            left, done = left - int(bounds[k]), done + 1
        doc = np.flatnonzero(sums + left >= least)
        total = sums[doc]
        for k in order[done:]:  # lists that only add to documents in the running
            own = slice(self.first[terms[k]], self.first[terms[k]] + self.count[terms[k]])
            at = np.searchsorted(self.doc[own], doc)
            at[at == self.count[terms[k]]] = 0
            total += np.where(self.doc[own][at] == doc, self.score[own][at] * weights[k], 0)
            left -= int(bounds[k])
            running = total + left >= least
            doc, total = doc[running], total[running]
        best = total >= least
        return doc[best], total[best]


def _frequencies(index: DataFrame, asked: np.ndarray) -> np.ndarray:
    """The number of documents that hold each asked term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(asked), np.int64)
        for batch in batches:
            for packed in batch.column("lists"):
                found += Shard(packed.as_py(), asked).count
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(found[term], pa.int64())], names=["term", "n"])

    found = index.select("lists").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(asked), np.int64)
    out[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def _best_of_block(index: DataFrame, items: pa.Table, id_type: str, documents: int, terms: int, top: int) -> DataFrame:
    """(query, item_id, doc_id, score): the best of every task for each query of one block."""
    texts = items.column("text").combine_chunks()
    term, item, times, _ = count_terms(texts if isinstance(texts, pa.Array) else texts.chunk(0))
    asked, term = np.unique(term, return_inverse=True)
    weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in _frequencies(index, asked)], np.int64)
    queries = [(int(k), term[item == k], weight[term[item == k]] * times[item == k]) for k in np.unique(item)]
    item_ids = items.column("item_id").combine_chunks()
    item_ids = item_ids if isinstance(item_ids, pa.Array) else item_ids.chunk(0)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {k: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for k, _, _ in queries}
        for batch in batches:
            for row in batch.to_pylist():
                shard, ids = Shard(row["lists"], asked), np.array(row["ids"], np.int64)
                shard.score_all(documents, terms)
                for k, own, weights in queries:
                    ids_before, before = best[k]
                    doc, score = shard.search(own, weights, int(before[-1]) if len(before) == top else 1)
                    if len(doc):
                        doc, score = np.append(ids_before, ids[doc]), np.append(before, score)
                        order = np.lexsort([doc, -score])[:top]
                        best[k] = doc[order], score[order]
        number = np.repeat(np.array(list(best), np.int64), [len(d) for d, _ in best.values()])
        both = [np.concatenate([np.zeros(0, np.int64), *[b[i] for b in best.values()]]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(number), item_ids.take(pa.array(number)), *map(pa.array, both)],
                                         names=["query", "item_id", "doc_id", "score"])

    return index.select("ids", "lists").mapInArrow(look, f"query long, item_id {id_type}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest score above 0 for every item.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Terms are runs of ASCII letters, digits and
    everything beyond ASCII; A-Z count as a-z.  Equal scores rank by ascending doc_id.  Null and empty
    texts have no terms: such items find nothing, such documents are never found.  Documents without an id
    are left out, also of the statistics.  Rows that repeat an item count once; different texts under one
    item_id are ranked apart.  Terms are compared by 64-bit hashes.
    """
    index = index_documents(docs)
    documents, terms = index.agg(F.sum("documents"), F.sum("terms")).first()
    items = items.select("item_id", "text").where("text is not null").distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    blocks = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes + 1
    ranked = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows or not terms:
            continue
        found = _best_of_block(index, own, id_type, documents, terms, top)
        part = (top_k_per_group(found, ["query"], [F.desc("score"), F.asc("doc_id")], top, ["doc_id"], "rank")
                .select("item_id", "rank", "doc_id", "score").checkpoint())
        ranked = part if ranked is None else ranked.unionByName(part)
    if ranked is None:
        return docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return ranked


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
