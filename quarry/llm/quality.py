"""Quality classifier: a small byte-level convolutional network over whole documents.

Learned filters run over every byte of a text.  Their strongest responses are
taken per chunk (chunks overlap by half), averaged over the document's chunks
and combined into one probability that the document is of good quality.

Training runs on the driver over the whole texts of a bounded, documented sample of
labelled documents (``SAMPLE_PER_CLASS`` per label).  The sample and its order depend on the
documents alone, so the same documents give the same scores on any cluster.  Scoring is
one map over all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import slices, text_buffer
from quarry.sources.tables import read_table

SAMPLE_PER_CLASS = 2000
CELL = 256  # positions; a chunk is two neighbouring cells
WIDTH, DEPTH, FILTERS = 5, 6, 24
STEPS, BATCH = 500, 48
THRESHOLD = 0.3


class Network(NamedTuple):
    bytes_: np.ndarray  # (256, DEPTH) learned byte vectors
    filters: np.ndarray  # (WIDTH * DEPTH, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray  # (1,)


def _windows(net: Network, data: np.ndarray) -> np.ndarray:
    """Byte vectors of every window of WIDTH bytes along the last axis, side by side."""
    vectors = net.bytes_[data]
    n = data.shape[-1] - WIDTH + 1
    return np.concatenate([vectors[..., k:k + n, :] for k in range(WIDTH)], axis=-1)


def pooled(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean over each text's chunks of the strongest response of every filter in a chunk."""
    out = np.zeros((len(offsets) - 1, FILTERS), np.float32)
    spots = np.maximum(np.diff(offsets) - WIDTH + 1, 0)  # windows that lie inside the text
    rows = np.flatnonzero(spots)
    if not len(rows):
        return out
    cells = -(-spots[rows] // CELL)
    first = np.cumsum(cells) - cells
    number = np.arange(cells.sum()) - np.repeat(first, cells)
    begin = np.repeat(offsets[rows], cells) + number * CELL
    stop = np.minimum(begin + CELL, np.repeat(offsets[rows] + spots[rows], cells))
    peaks = np.empty((len(begin), FILTERS), np.float32)
    step = 256  # cells at a time keep the responses in the processor's cache
    for k in range(0, len(begin), step):
        low, high = begin[k:k + step], stop[k:k + step]
        seen = _windows(net, data[low[0]:high[-1] + WIDTH - 1]) @ net.filters
        cuts = np.stack([low, high], 1).ravel() - low[0]
        cuts[-1] = min(cuts[-1], len(seen) - 1)
        best = np.maximum.reduceat(seen, cuts, axis=0)[::2]
        best[-1] = seen[low[-1] - low[0]:].max(0)
        peaks[k:k + step] = best
    peaks = np.maximum(peaks + net.bias, 0)
    last = np.zeros(len(peaks), bool)
    last[first + cells - 1] = True
    chunks = peaks.copy()
    chunks[:-1] = np.where(last[:-1, None], peaks[:-1], np.maximum(peaks[:-1], peaks[1:]))
    many = np.repeat(cells > 1, cells)
    keep = ~(last & many)  # the last cell is already part of the chunk before it
    sums = np.add.reduceat(np.where(keep[:, None], chunks, 0), first, axis=0)
    out[rows] = sums / np.maximum(cells - 1, 1)[:, None]
    return out


def probability(net: Network, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features.astype(np.float64) @ net.weights + net.offset[0])))


class Cells(NamedTuple):
    """Whole texts cut into cells of CELL places at which a window can lie."""
    data: np.ndarray  # (cells, CELL + WIDTH - 1) bytes
    places: np.ndarray  # windows inside the text, CELL but in a text's last cell
    first: np.ndarray  # first cell of each text
    count: np.ndarray


def cut_cells(texts: list[bytes]) -> Cells:
    """Cells of texts that have WIDTH bytes or more."""
    size = np.array([len(t) for t in texts], np.int64)
    count = -(-(size - WIDTH + 1) // CELL)
    first = np.cumsum(count) - count
    number = np.arange(count.sum()) - np.repeat(first, count)
    begin = np.repeat(np.cumsum(size) - size, count) + number * CELL
    data = np.frombuffer(b"".join(texts) + bytes(CELL + WIDTH), np.uint8)
    return Cells(data[begin[:, None] + np.arange(CELL + WIDTH - 1)],
                 np.minimum(np.repeat(size - WIDTH + 1, count) - number * CELL, CELL), first, count)


def _peaks(net: Network, cells: Cells, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and strength of every filter's strongest response in each of the cells ``own``."""
    found = []
    for k in range(0, len(own), 256):
        part = own[k:k + 256]
        seen = _windows(net, cells.data[part]) @ net.filters
        seen[np.arange(CELL) >= cells.places[part][:, None]] = -np.inf
        at = seen.argmax(1)
        found.append((at, np.take_along_axis(seen, at[:, None], 1)[:, 0]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def train(texts: list[bytes], labels: np.ndarray, good_share: float, seed: int = 1) -> Network:
    """Fit the network with Adam on whole texts of WIDTH bytes or more.

    Labels are drawn equally often; the offset is then moved to ``good_share``,
    the share of good documents among all labelled ones.
    """
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.5, (256, DEPTH)), rng.normal(0, 0.3, (WIDTH * DEPTH, FILTERS)),
              np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS), np.zeros(1)]
    params = [p.astype(np.float32) for p in params]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    by_label = [np.flatnonzero(labels == k) for k in (0, 1)]
    cells = cut_cells(texts)
    for step in range(1, STEPS + 1):
        pick = np.concatenate([rng.choice(rows, BATCH // 2) for rows in by_label])
        net, truth, count = Network(*params), labels[pick], cells.count[pick]
        first = np.cumsum(count) - count
        doc = np.repeat(np.arange(len(pick)), count)
        own = np.arange(len(doc)) + np.repeat(cells.first[pick] - first, count)
        at, peak = _peaks(net, cells, own)

        # A chunk's response is the stronger one of its two cells; a text's is the mean over its chunks.
        share = np.zeros_like(peak)
        share[first[count == 1]] = 1
        chunk = np.flatnonzero(np.append(doc[1:] == doc[:-1], False))
        ahead = peak[chunk] >= peak[chunk + 1]
        share[chunk] += ahead
        share[chunk + 1] += ~ahead
        share /= np.maximum(count - 1, 1)[doc][:, None]
        top = peak + net.bias
        features = np.add.reduceat(share * np.maximum(top, 0), first)
        error = (probability(net, features) - truth).astype(np.float32) / BATCH

        back = error[doc][:, None] * net.weights * (top > 0) * share
        cell, number = np.nonzero(back)
        pull = back[cell, number]
        won = cells.data[own[cell][:, None], at[cell, number][:, None] + np.arange(WIDTH)]  # bytes behind each peak
        by_byte = np.bincount((won[..., None] * np.int64(DEPTH) + np.arange(DEPTH)).ravel(),
                              (pull[:, None] * net.filters.T[number]).ravel(), 256 * DEPTH).reshape(256, DEPTH)
        by_filter = np.zeros((FILTERS, WIDTH * DEPTH), np.float32)
        np.add.at(by_filter, number, pull[:, None] * net.bytes_[won].reshape(len(won), -1))
        slopes = [by_byte, by_filter.T, back.sum(0), features.T @ error + 1e-4 * net.weights, error.sum(keepdims=True)]
        for p, g, (m, v) in zip(params, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.02 * (1 - step / (STEPS + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    params[4] = params[4] + np.float32(np.log(good_share / (1 - good_share)))
    return Network(*params)


def fit_quality(docs: DataFrame, labels: DataFrame, trainable: Column | None = None,
                sample_per_class: int = SAMPLE_PER_CLASS) -> Network | None:
    """Train on at most ``sample_per_class`` documents of each label.

    ``trainable`` is a condition on ``doc_id`` that keeps rows out of training.
    Labels other than 0 and 1, null ids and ids whose text has fewer than WIDTH bytes are
    passed over.  None when either label has no document to learn from.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if trainable is not None:
        known = known.where(trainable)
    known = known.select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    order = [F.xxhash64("doc_id", "quality"), "doc_id"]
    picked = (known.where("quality = 0").orderBy(*order).limit(sample_per_class)
              .unionByName(known.where("quality = 1").orderBy(*order).limit(sample_per_class)))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= WIDTH)
            .join(F.broadcast(picked), "doc_id")  # bounded by sample_per_class
            .groupBy("doc_id", "quality").agg(F.min("text").alias("text")).collect())
    rows = sorted((r["quality"], bytes(r["text"])) for r in rows)
    truth = np.array([quality for quality, _ in rows])
    if len(np.unique(truth)) < 2:
        return None
    return train([text for _, text in rows], truth, counts[1] / (counts[0] + counts[1]))


def score_quality(docs: DataFrame, net: Network | None) -> DataFrame:
    """All columns of ``docs`` plus ``quality_score``, the probability of good quality.

    Null and empty texts are scored like any text without a response.  Without
    a trained network every score is 0.5.  Only ``text`` decides the score.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if net is None:
                found = np.full(batch.num_rows, 0.5)
            else:
                found = probability(net, pooled(net, *text_buffer(batch.column("text"))))
            yield batch.append_column("quality_score", pa.array(found, pa.float64()))

    docs = docs.drop("quality_score")
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, quality_score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every fifth id (by checksum) is held out of training."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    net = fit_quality(docs, labels, ~held_out)
    return score_quality(docs.select("doc_id", "text"), net).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
