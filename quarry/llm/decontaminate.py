"""Benchmark decontamination: which documents contain passages of benchmark items.

A prefix-filtered set join.  Every run of ``window`` words of an item is a
window (a shorter item is one window).  A document contains a window only if it
contains all its shingles, so one shingle decides whether a document is worth a
look, and the rarest one is taken.  Where it occurs, the window's length and the
shingle's position in it give the only place at which the window can lie; the words
there are compared one by one.

The items are the query set: they are indexed in blocks of at most
``BLOCK_BYTES`` of text, and each block passes over the documents in a map without
a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import LETTER_OR_DIGIT, ngram_hashes, slices, words_of
from quarry.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
BLOCK_BYTES = 32 << 20
FILTER_BITS = 22


class WindowIndex(NamedTuple):
    words: np.ndarray  # word hashes of all items
    start: np.ndarray  # first word of each distinct window
    length: np.ndarray
    keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # shingle length: key, window, offset
    owners: np.ndarray  # items of the windows, window by window
    first_owner: np.ndarray
    item_ids: np.ndarray


def index_windows(item_ids: list[str | None], texts: pa.Array, window: int = WINDOW,
                  shingle: int = SHINGLE) -> WindowIndex:
    """Index every distinct window of the items under its rarest shingle."""
    words = words_of(texts, LETTER_OR_DIGIT)
    count = np.diff(words.first)
    length = np.minimum(count, window)
    spots = np.where(count > 0, count - length + 1, 0)
    item = np.repeat(np.arange(len(count)), spots)
    start = np.arange(len(item)) - np.repeat(np.cumsum(spots) - spots, spots) + words.first[item]
    length = length[item]
    content = np.zeros(len(item), np.uint64)
    for m in np.unique(length):
        content[length == m] = ngram_hashes(words.hash, int(m))[start[length == m]]
    _, one, same = np.unique(content, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([same, item], 1), axis=0)
    start, length = start[one], length[one]
    keys = {}
    for size in np.unique(np.minimum(length, shingle)):
        grams = ngram_hashes(words.hash, int(size))
        _, number, seen = np.unique(grams, return_inverse=True, return_counts=True)
        own = np.flatnonzero(np.minimum(length, shingle) == size)
        best, offset = np.full(len(own), np.iinfo(np.int64).max), np.zeros(len(own), np.int64)
        for k in range(int(length[own].max()) - int(size) + 1):
            inside = np.flatnonzero(k + size <= length[own])
            rarity = seen[number[start[own[inside]] + k]]
            better = inside[rarity < best[inside]]
            best[better], offset[better] = rarity[rarity < best[inside]], k
        key = grams[start[own] + offset]
        order = np.argsort(key, kind="stable")
        keys[int(size)] = key[order], own[order], offset[order]
    return WindowIndex(words.hash, start, length, keys, pairs[:, 1],
                       np.searchsorted(pairs[:, 0], np.arange(len(one) + 1)),
                       np.array(item_ids, object))


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... (count of them) of every range, one after another."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)


def occurrences(index: WindowIndex, words: np.ndarray, text_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence of an indexed window."""
    places, windows = [], []
    for size, (key, window, offset) in index.keys.items():
        grams = ngram_hashes(words, size)
        low_bits = np.uint64((1 << FILTER_BITS) - 1)
        wanted = np.zeros(1 << FILTER_BITS, bool)
        wanted[key & low_bits] = True
        at = np.flatnonzero(wanted[grams & low_bits])
        low, high = np.searchsorted(key, grams[at]), np.searchsorted(key, grams[at], "right")
        entry = ranges(low, high - low)
        start = np.repeat(at, high - low) - offset[entry]
        found = window[entry]
        length = index.length[found]
        text = np.searchsorted(text_first, np.repeat(at, high - low), "right") - 1
        fits = (start >= text_first[text]) & (start + length <= text_first[text + 1])
        start, found, length = start[fits], found[fits], length[fits]
        same = np.ones(len(start), bool)
        for k in range(int(length.max()) if len(length) else 0):
            live = np.flatnonzero(same & (k < length))
            same[live] = words[start[live] + k] == index.words[index.start[found[live]] + k]
        places.append(start[same])
        windows.append(found[same])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(windows)


def _mark(index: WindowIndex, batch: pa.RecordBatch) -> list[pa.Array]:
    """Word count, hit runs and hit items of each text, what the batch already has included."""
    words = words_of(batch.column("text"), LETTER_OR_DIGIT)
    place, window = occurrences(index, words.hash, words.first)
    texts = batch.num_rows
    old_runs, old_items = batch.column("hit_runs"), batch.column("hit_items")
    old = old_runs.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2).astype(np.int64)
    base = np.repeat(words.first[:-1], np.asarray(old_runs.value_lengths()) // 2)
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, np.concatenate([place, old[:, 0] + base]), 1)
    np.add.at(change, np.concatenate([place + index.length[window], old[:, 1] + base]), -1)
    hit = np.cumsum(change)[:-1] > 0
    text = np.repeat(np.arange(texts), np.diff(words.first))
    new = np.ones(len(hit), bool)
    new[1:] = ~hit[:-1] | (text[1:] != text[:-1])
    end = np.ones(len(hit), bool)
    end[:-1] = ~hit[1:] | (text[1:] != text[:-1])
    begin, stop = np.flatnonzero(hit & new), np.flatnonzero(hit & end) + 1
    runs = np.stack([begin, stop], 1) - words.first[text[begin]][:, None]
    run_at = 2 * np.searchsorted(text[begin], np.arange(texts + 1))

    count = index.first_owner[window + 1] - index.first_owner[window]
    owner = index.owners[ranges(index.first_owner[window], count)]
    pairs = np.unique(np.stack([np.repeat(text[place], count), owner], 1), axis=0)
    cut = np.searchsorted(pairs[:, 0], np.arange(texts + 1))
    items = [sorted({*(old or ()), *index.item_ids[pairs[a:b, 1]]}, key=lambda x: (x is None, x or ""))
             if a < b else old for a, b, old in zip(cut[:-1], cut[1:], old_items.to_pylist(), strict=True)]
    return [pa.array(np.diff(words.first), pa.int64()),
            pa.ListArray.from_arrays(pa.array(run_at, pa.int32()), pa.array(runs.ravel(), pa.int32())),
            pa.array(items, pa.list_(pa.string()))]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` plus what they share with benchmark ``items``.

    ``n_words``: words of the text (letters, digits and everything beyond ASCII; A-Z count
    as a-z).  ``hit_runs``: first word and word after each run of words inside a window,
    in pairs.  ``hit_items``: ids (text) of the items with windows in the document.
    Null and empty texts have no words, items without words no windows; items
    that repeat an id count once.  Without items nothing is hit.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total) // block_bytes + 1
    marked = docs.drop("n_words", "hit_runs", "hit_items").withColumns({
        "n_words": F.lit(0).cast("long"), "hit_runs": F.array().cast("array<int>"),
        "hit_items": F.array().cast("array<string>")})
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = part.column("text").combine_chunks()
        index = index_windows(part.column("item_id").to_pylist(),
                              texts if isinstance(texts, pa.Array) else texts.chunk(0))

        def mark(batches: Iterator[pa.RecordBatch], index: WindowIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                kept = batch.columns[:-3]
                yield pa.RecordBatch.from_arrays([*kept, *_mark(index, batch)], names=batch.schema.names)

        marked = marked.mapInArrow(mark, marked.schema)
    return marked


def hit_word_count(runs: str = "hit_runs") -> F.Column:
    """Number of words inside the hit runs."""
    return F.aggregate(F.transform(runs, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                       F.lit(0), lambda a, x: a + x).cast("long")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items that every document shares with the benchmark."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    ids = F.array_join(F.array_sort("hit_items"), ",")
    return (find_benchmark_passages(docs.select("doc_id", "text"), items)
            .select("doc_id", "n_words", hit_word_count().alias("n_hit"),
                    F.size("hit_items").cast("long").alias("n_items"),
                    F.sha2(ids.cast("binary"), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
