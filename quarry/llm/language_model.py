"""Language-model scores: prediction by partial matching over bytes.

A trie of byte contexts (up to ``ORDER`` bytes) counts which byte follows which
context in the training texts.  A byte's probability comes from the longest
context that it was seen in; every context on the way there costs an escape (half a count for
each of its different successors), and the bytes that a longer context
already offered are excluded from the shorter ones.  A text's score is the log10
probability of all its bytes and its end.

The trie is spread over buckets by its two latest context bytes and never gathered: each
block of texts asks for its distinct byte strings.  Only the counts of byte pairs (at most
65 536) go to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import (ANSWER, Block, answered, bucket_count, each_block, pack_blocks, read_message,
                               request_rows, write_message)
from quarry.llm.text import FOLDED_VALUES, NOT_SPACE, eight_bytes, mix, prefix_hashes, span_hashes
from quarry.sources.tables import read_table

ORDER = 5
EDGE = 0xFF  # stands for the start and the end of a text; never part of UTF-8
END_WORD = np.uint64(2)
SMOOTH = 0.1


def edged(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the block's texts and every text end with its context, and the text of each."""
    size = np.diff(block.first)
    wide = np.full(len(block.data) + ORDER * (len(size) + 1), EDGE, np.uint8)
    begin = block.first[:-1] + ORDER * np.arange(1, len(size) + 1)
    for at, low, high in zip(begin, block.first[:-1], block.first[1:], strict=True):
        wide[at:at + high - low] = block.data[low:high]
    grams = eight_bytes(np.append(wide, np.zeros(7 - ORDER, np.uint8))).astype(np.uint64) >> np.uint64(8 * (7 - ORDER))
    keep = np.ones(len(grams), bool)
    for k in range(1, ORDER):  # of the edges after a text only the first is its end
        keep[begin + size - ORDER + k] = False
    return grams[keep], np.repeat(np.arange(len(size)), size + 1)


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and one end each, and the text of each."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = NOT_SPACE[block.data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = block.first[:-1][np.diff(block.first) > 0]
    before[edges] = False
    after[edges[1:] - 1] = False
    start, end = np.flatnonzero(inside[1:-1] & ~before), np.flatnonzero(inside[1:-1] & ~after) + 1
    words = mix(span_hashes(prefix_hashes(block.data, FOLDED_VALUES), start, end))
    texts = len(block.first) - 1
    text = np.concatenate([np.searchsorted(block.first, start, "right") - 1, np.arange(texts)])
    return np.concatenate([words, np.full(texts, END_WORD)]), text


def buckets_of(block: Block, buckets: int) -> list[tuple]:
    """For byte strings and for words: the keys, the text of each, and what gives a key its bucket."""
    grams, gram_text = edged(block)
    words, word_text = word_hashes(block)
    return [(grams, gram_text, lambda k: mix((k >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(buckets)),
            (words >> np.uint64(1), word_text, lambda k: (k >> np.uint64(20)) % np.uint64(buckets))]


def questions(keys: np.ndarray, counted: np.ndarray, bucket: Callable) -> tuple[np.ndarray, ...]:
    """Distinct keys (under 2^63) by bucket, how often each is counted, and their buckets."""
    marked = np.sort((keys << np.uint64(1)) | counted)
    keys = marked >> np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    count, keys = np.add.reduceat(marked & np.uint64(1), first).astype(np.int64), keys[first]
    place = bucket(keys).astype(np.int64)
    order = np.argsort(place, kind="stable")
    return keys[order], count[order], place[order]


def replies(keys: np.ndarray, text: np.ndarray, bucket: Callable, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The answer for every key, from answers in the order of ``questions``, and the text that it belongs to."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    by_key = np.empty_like(answers)
    by_key[np.argsort(bucket(keys[new]), kind="stable")] = answers
    return by_key[np.cumsum(new) - 1], text[order]


class Level:
    """Trie nodes of one depth: the counts of each byte after each context."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shorter: Level | None):
        self.keys, same = np.unique(grams, return_inverse=True)
        self.counts = np.bincount(same, counts, len(self.keys))
        self.contexts, first = np.unique(self.keys >> np.uint64(8), return_index=True)
        self.total = np.add.reduceat(self.counts, first) if len(first) else self.counts
        self.kinds = np.diff(np.append(first, len(self.keys))).astype(float)
        if shorter is not None and len(first):  # what this context's successors count in the shorter one
            self.covered = np.add.reduceat(shorter.counts_of(self.keys & shorter.mask), first)

    mask = np.uint64(0)

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        at, found = lookup(self.keys, keys)
        return np.where(found, self.counts[at] if len(self.counts) else 0, 0)


def lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


def build_trie(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> list[Level]:
    """Levels from no context to the longest; the two lowest come from the counts of byte pairs."""
    seen = np.flatnonzero(pairs).astype(np.uint64)
    levels: list[Level] = []
    for k in range(ORDER + 1):
        mask = np.uint64((1 << 8 * (k + 1)) - 1)
        level = (Level(seen & mask, pairs[seen.astype(np.int64)], levels[-1] if levels else None) if k < 2
                 else Level(grams & mask, counts, levels[-1]))
        level.mask = mask
        levels.append(level)
    return levels


def log_probabilities(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each byte string after the bytes before it."""
    out, live = np.zeros(len(grams)), np.ones(len(grams), bool)
    covered, kinds = np.zeros(len(grams)), np.zeros(len(grams))
    for level in reversed(levels):
        keys = grams & level.mask
        at, known = lookup(level.contexts, keys >> np.uint64(8))
        if not known.any():
            continue
        total = np.where(known, level.total[at], 0) - covered
        new = np.where(known, level.kinds[at], 0) - kinds
        count = level.counts_of(keys)
        coded = live & known & (count > 0)
        out[coded] += np.log10((count[coded] - 0.5) / total[coded])
        live &= ~coded
        escaped = live & known & (total > 0)
        out[escaped] += np.log10(0.5 * new[escaped] / total[escaped])
        if level is not levels[0]:
            covered = np.where(known, level.covered[at], covered)
            kinds = np.where(known, level.kinds[at], kinds)
    left = 256 - (levels[0].kinds[0] if len(levels[0].kinds) else 0)
    out[live] -= np.log10(left)
    return out


def _pair_counts(blocks: DataFrame) -> np.ndarray:
    """How often each byte follows each byte in the training texts."""
    def rows(counts: np.ndarray) -> pa.RecordBatch:
        parts = counts.reshape(16, -1)
        return pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()),
                                           pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block(batch.slice(k, 1).to_pylist()[0])
                grams, text = edged(block)
                total += np.bincount((grams[block.flags[text]] & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
        yield rows(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((16, 1 << 12), np.int64)
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                total[part] += np.frombuffer(counts.as_buffer(), np.int64)
        yield rows(total)

    schema = "part int, counts binary"
    summed = blocks.mapInArrow(count, schema).repartition(16, "part").mapInArrow(add, schema)
    out = np.zeros((16, 1 << 12), np.int64)
    for row in summed.collect():  # 16 rows from each of 16 tasks
        out[row["part"]] += np.frombuffer(row["counts"], np.int64)
    return out.ravel()


def _word_totals(blocks: DataFrame) -> tuple[int, int]:
    """How many words and ends the training texts have, and how many different ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block(batch.slice(k, 1).to_pylist()[0])
                words, text = word_hashes(block)
                keys, times = np.unique(words[block.flags[text]] >> np.uint64(1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(times, pa.int64())],
                                                 names=["word", "times"])

    words = blocks.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    total, kinds = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    return total, kinds


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``, ``flag``: whether to learn from it).

    Returns ``doc_id``, ``flag``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies) and
    ``score`` (log10 probability under the byte model).  A null text is an empty one: only its
    end is scored.  Without training texts all bytes are equally likely.  Words are
    told apart by 64-bit hashes.
    """
    docs = docs.withColumn("flag", F.coalesce("flag", F.lit(False)))
    buckets = bucket_count(docs)
    blocks = pack_blocks(docs)
    pairs = _pair_counts(blocks)
    total, kinds = _word_totals(blocks)

    def ask(block: Block, _: list) -> pa.RecordBatch:
        (grams, gram_count, gram_at), (words, word_count, word_at) = (
            questions(keys, block.flags[text], bucket) for keys, text, bucket in buckets_of(block, buckets))
        return request_rows(block.number, lambda g, w: write_message(grams[g], gram_count[g], words[w], word_count[w]),
                            gram_at, word_at)

    def answer(bodies: list[bytes]) -> list[bytes]:
        asked = [read_message(b, np.uint64, np.int64, np.uint64, np.int64) for b in bodies]
        grams, same = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
        counts = np.bincount(same, np.concatenate([a[1] for a in asked]), len(grams))
        levels = build_trie(grams[counts > 0], counts[counts > 0], pairs)
        scores = log_probabilities(levels, grams)[same].astype(np.float32)
        words, same_word = np.unique(np.concatenate([a[2] for a in asked]), return_inverse=True)
        seen = np.bincount(same_word, np.concatenate([a[3] for a in asked]), len(words)).astype(np.int64)
        at_g, at_w = (np.cumsum([0, *[len(a[k]) for a in asked]]) for k in (0, 2))
        return [write_message(scores[a:b], seen[same_word[c:d]])
                for a, b, c, d in zip(at_g[:-1], at_g[1:], at_w[:-1], at_w[1:], strict=True)]

    def finish(block: Block, answers: list) -> pa.RecordBatch:
        got = [read_message(body, np.float32, np.int64) for _, body in answers]
        texts = len(block.ids)
        (chance, gram_text), (seen, word_text) = (
            replies(*asked, np.concatenate([g[k] for g in got])) for k, asked in enumerate(buckets_of(block, buckets)))
        score = np.bincount(gram_text, chance, texts)
        tokens = np.bincount(word_text, minlength=texts)
        base = (np.bincount(word_text, np.log10(seen + SMOOTH), texts)
                - tokens * np.log10(total + SMOOTH * (kinds + 1)))
        return pa.RecordBatch.from_arrays(
            [pa.array(block.ids, pa.int64()), pa.array(block.flags), pa.array(tokens, pa.int64()),
             pa.array(np.bincount(word_text, seen > 0, texts).astype(np.int64)),
             pa.array(np.full(texts, total), pa.int64()), pa.array(base), pa.array(score)],
            names=["doc_id", "flag", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = answered(each_block(blocks, ask, ANSWER), answer)
    return each_block(blocks, finish, "doc_id long, flag boolean, n_tokens long, n_known long, "
                      "train_tokens long, base_score double, score double", answers)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; every tenth id (by checksum) is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("flag"))
    return score_texts(docs).select("doc_id", (~F.col("flag")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
