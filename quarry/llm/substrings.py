"""Suffix-array dedup: remove every passage that also occurs in an earlier document.

A byte goes if a ``LENGTH``-byte string that covers it also starts in a document with a
smaller id.  Equal strings are found by sorting suffixes.  Comparisons use prefix
polynomial hashes: a binary search over hashes finds how far two suffixes agree, so a
comparison takes a number of steps that grows with the logarithm of that length.  A
mergesort puts the suffixes in order and neighbours that agree over the whole
length are verified byte by byte.

To sort over a cluster, every window of ``LENGTH`` bytes is filed under an anchor, the
``GRAM`` bytes in it with the smallest hash; equal windows have equal anchors.  A first
exchange finds anchors that occur in two documents or more, a second one sends only the text
around those to be sorted.  A block sends equal pieces once, so passages that very many
documents share cost one entry per block.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import (ANSWER, Block, answered, bucket_count, each_block, pack_blocks, read_message,
                               request_rows, write_message)
from quarry.llm.text import BASE, eight_bytes, mix, powers, prefix_hashes, span_hashes
from quarry.sources.tables import read_table

LENGTH = 50
GRAM = 16
TILE = 1 << 16
PLACE = np.uint64((1 << 17) - 1)  # low bits that hold an anchor's place in its tile
BUCKET_TEXT = 4 << 20
LAST = np.iinfo(np.int64).max  # stands for a null id: later than all others


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... (count of them) of every range, one after another."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)


def longest_common(data: np.ndarray, prefix: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Bytes over which the suffixes at ``a`` and ``b`` agree (up to ``most``), by binary search over hashes."""
    same, step = np.zeros(len(a), np.int64), 1 << (most.bit_length() - 1)
    shift = powers(len(prefix), inverse=True)
    while step:
        longer = np.minimum(same + step, most)
        equal = (prefix[a + longer] - prefix[a]) * shift[a] == (prefix[b + longer] - prefix[b]) * shift[b]
        same = np.where(equal, longer, same)
        step >>= 1
    return same


def sort_suffixes(data: np.ndarray, starts: np.ndarray, most: int = LENGTH) -> np.ndarray:
    """``starts`` in the order of the strings of ``most`` bytes that begin there.

    The first eight bytes are sorted as numbers.  A bottom-up mergesort does the rest: in each round all pairs of sorted runs are merged at once, and every
    suffix finds its place in the other run by binary search.
    """
    prefix, n = prefix_hashes(data), len(starts)
    heads = eight_bytes(np.append(data, np.zeros(8, np.uint8)))[starts].astype(np.uint64)
    order = np.argsort(heads, kind="stable")
    heads, order = heads[order], starts[order]
    # Only runs of equal heads are out of order now, and merging moves nothing else.

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        same = longest_common(data, prefix, a, b, most)
        ends = same == most
        reach = np.where(ends, 0, same)
        return np.where(ends, ties, data[a + reach] < data[b + reach])

    width = 1
    while width < n:
        middles = np.arange(width, n, 2 * width)
        middles = middles[heads[middles - 1] == heads[middles]]
        first = np.maximum(np.searchsorted(heads, heads[middles]), middles - width)
        last = np.minimum(np.searchsorted(heads, heads[middles], "right"), middles + width)
        at = ranges(first, last - first)
        middle, first, last = (np.repeat(x, last - first) for x in (middles, first, last))
        left = at < middle
        low, high = np.where(left, middle, first), np.where(left, last, middle)
        other = low.copy()
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            half = (low[open_] + high[open_]) // 2
            # A suffix of the right run goes behind its equals in the left one.
            ahead = before(order[half], order[at[open_]], ~left[open_])
            low[open_] = np.where(ahead, half + 1, low[open_])
            high[open_] = np.where(ahead, high[open_], half)
        merged = order.copy()
        merged[np.where(left, at, at - middle + first) + low - other] = order[at]
        order, width = merged, width * 2
    return order


def equal_groups(data: np.ndarray, order: np.ndarray, most: int = LENGTH) -> np.ndarray:
    """Group number of each sorted suffix; neighbours are in one group if all ``most`` bytes agree."""
    new = np.ones(len(order), bool)
    new[1:] = False
    for k in range(most):  # collisions of hashes end here
        new[1:] |= data[order[1:] + k] != data[order[:-1] + k]
    return np.cumsum(new) - 1


def gram_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of GRAM bytes given as two numbers."""
    return mix(first.astype(np.uint64) * BASE + second)


class Pieces:
    """Windows of a block by anchor: runs of window starts that have the same anchor."""

    def __init__(self, block: Block):
        data, count = block.data, max(len(block.data) - LENGTH + 1, 0)
        inside = np.zeros(count + 2, bool)  # windows that lie in one text
        for low, high in pairwise(block.first):
            inside[low + 1:max(high - LENGTH + 2, low + 1)] = True
        anchor = np.zeros(count, np.int32)
        for at in range(0, count, TILE):  # tiles stay in the processor's cache
            words = eight_bytes(data[at:at + TILE + LENGTH - 1])
            least = gram_hashes(words[:-8], words[8:]) & ~PLACE | np.arange(len(words) - 8, dtype=np.uint64)
            reach, width = 1, LENGTH - GRAM + 1
            while reach < width:  # the smallest of ``width`` neighbours, the leftmost of equals
                step = min(reach, width - reach)
                least, reach = np.minimum(least[:-step], least[step:]), reach + step
            anchor[at:at + len(least)] = (least & PLACE).astype(np.int32) + at
        new = np.ones(count + 1, bool)
        new[1:-1] = anchor[1:] != anchor[:-1]
        own = inside[1:-1]
        self.low = np.flatnonzero(own & (new[:-1] | ~inside[:-2]))
        self.high = np.flatnonzero(own & (new[1:] | ~inside[2:])) + 1  # after the last window start
        self.text = np.searchsorted(block.first, self.low, "right") - 1
        words, anchor = eight_bytes(data), anchor[self.low]
        self.anchor = gram_hashes(words[anchor], words[anchor + 8])

    def keep(self, which: np.ndarray) -> None:
        self.anchor, self.low, self.high, self.text = (x[which] for x in (self.anchor, self.low, self.high, self.text))


def anchor_requests(pieces: Pieces, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors by bucket, whether two texts of the block have them, their buckets, and each piece's number."""
    place = (pieces.anchor >> np.uint64(32)) % np.uint64(buckets)
    key = (place << np.uint64(32)) | (pieces.anchor & np.uint64(0xFFFFFFFF))
    keys, one, same = np.unique(key, return_index=True, return_inverse=True)
    many = np.zeros(len(keys), bool)
    many[same[pieces.text != pieces.text[one][same]]] = True
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), many, (keys >> np.uint64(32)).astype(np.int64), same


def piece_requests(block: Block, pieces: Pieces, ids: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """One of each set of equal pieces (that of the smallest id) by bucket, and each piece's number among them."""
    size = (pieces.high - pieces.low).astype(np.uint64)
    content = mix(span_hashes(prefix_hashes(block.data), pieces.low, pieces.high + LENGTH - 1) + size)
    order = np.lexsort((ids[pieces.text], content))
    new = np.ones(len(order), bool)
    new[1:] = content[order[1:]] != content[order[:-1]]
    first = order[new]
    bucket = ((pieces.anchor[first] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    number = np.empty(len(first), np.int64)
    number[by_bucket] = np.arange(len(first))
    same = np.empty(len(order), np.int64)
    same[order] = number[np.cumsum(new) - 1]
    return first[by_bucket], bucket[by_bucket], same


def shared_anchors(bodies: list[bytes]) -> list[bytes]:
    """For each block, which of its anchors occur in other texts as well."""
    asked = [read_message(b, np.uint32, np.bool_) for b in bodies]
    anchors = np.concatenate([a[0] for a in asked])
    keys, same, count = np.unique(anchors, return_inverse=True, return_counts=True)
    shared = count > 1
    shared[same[np.concatenate([a[1] for a in asked])]] = True
    found, at = shared[same], np.cumsum([0, *[len(a[0]) for a in asked]])
    return [write_message(found[a:b]) for a, b in pairwise(at)]


def earlier_windows(bodies: list[bytes]) -> list[bytes]:
    """For each block, which windows of its pieces also lie in a document with a smaller id."""
    asked = [read_message(b, np.int64, np.uint8, np.uint8) for b in bodies]
    owner, windows = (np.concatenate([a[k] for a in asked]).astype(np.int64) for k in (0, 1))
    data = np.concatenate([a[2] for a in asked])
    length = windows + LENGTH - 1
    begin = np.cumsum(length) - length
    prefix = prefix_hashes(data)
    # Equal pieces of several blocks: all windows of the later ones are known to be earlier elsewhere.
    content = mix(span_hashes(prefix, begin, begin + length) + windows.astype(np.uint64))
    order = np.lexsort((owner, content))
    alike = np.zeros(len(order), bool)
    pair = np.flatnonzero((content[order[1:]] == content[order[:-1]]) & (windows[order[1:]] == windows[order[:-1]]))
    a, b = order[pair], order[pair + 1]
    true = np.ones(len(pair), bool)
    for k in range(int(length.max()) if len(length) else 0):
        live = np.flatnonzero(k < length[a])
        true[live] &= data[begin[a[live]] + k] == data[begin[b[live]] + k]
    alike[pair[true] + 1] = True
    lead = order[np.maximum.accumulate(np.where(alike, 0, np.arange(len(order))))] if len(order) else order
    leader = np.empty_like(order)
    leader[order] = lead
    del order, content

    own = np.flatnonzero(leader == np.arange(len(leader)))
    start = ranges(begin[own], windows[own])
    holder = np.repeat(own, windows[own])
    window = span_hashes(prefix, start, start + LENGTH)
    by_hash = np.argsort(window)
    same = window[by_hash[1:]] == window[by_hash[:-1]]
    repeated = np.zeros(len(start) + 1, bool)
    repeated[:-2][same] = True
    repeated[1:-1][same] = True
    again = by_hash[repeated[:len(by_hash)]]  # no other suffix can have an equal
    del window, by_hash, prefix
    early = np.zeros(len(data), bool)
    if len(again):
        by_start = np.sort(again)
        order = sort_suffixes(data, start[by_start])
        group = equal_groups(data, order)
        doc = owner[holder[by_start[np.searchsorted(start[by_start], order)]]]
        smallest = np.full(group[-1] + 1, LAST)
        np.minimum.at(smallest, group, doc)
        early[order[smallest[group] < doc]] = True
    spot = ranges(begin[leader], windows)
    found = early[spot] | np.repeat(owner[leader] < owner, windows)
    at = np.concatenate([[0], np.cumsum(windows)])[np.cumsum([0, *[len(a[0]) for a in asked]])]
    return [write_message(np.packbits(found[a:b]), np.array([b - a])) for a, b in pairwise(at)]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of ``docs`` (``doc_id``, ``text``).

    ``removed`` lists first byte and byte after each removed run, in pairs, and ``kept`` holds
    the remaining bytes in one piece (a cut can fall inside a character).  All strings are judged on the
    input.  A null text is an empty one; texts under ``LENGTH`` bytes stay whole.  Rows
    with the same id do not remove each other's text; a null id counts as later than all others.
    """
    buckets = bucket_count(docs, BUCKET_TEXT)
    blocks = pack_blocks(docs.select("doc_id", "text", F.lit(False).alias("flag")))

    def prepared(block: Block, answers: list) -> tuple[Pieces, np.ndarray]:
        pieces = Pieces(block)
        if len(pieces.low):
            number = anchor_requests(pieces, buckets)[3]
            pieces.keep(np.concatenate([read_message(body, np.bool_)[0] for _, body in answers])[number])
        return pieces, np.array([LAST if i is None else i for i in block.ids], np.int64)

    def ask_anchors(block: Block, _: list) -> pa.RecordBatch:
        anchors, many, place, _ = anchor_requests(Pieces(block), buckets)
        return request_rows(block.number, lambda own: write_message(anchors[own], many[own]), place)

    def ask_pieces(block: Block, answers: list) -> pa.RecordBatch:
        pieces, ids = prepared(block, answers)
        first, place, _ = piece_requests(block, pieces, ids, buckets)

        def write(part: slice) -> bytes:
            own = first[part]
            count = pieces.high[own] - pieces.low[own]
            return write_message(ids[pieces.text[own]], count.astype(np.uint8),
                                 block.data[ranges(pieces.low[own], count + LENGTH - 1)])

        return request_rows(block.number, write, place)

    def finish(block: Block, answers: list) -> pa.RecordBatch:
        pieces, ids = prepared(block, [a for a in answers if a[0] < buckets])
        change = np.zeros(len(block.data) + 1, np.int64)
        if len(pieces.low):
            first, _, same = piece_requests(block, pieces, ids, buckets)
            early = []
            for body in (body for bucket, body in answers if bucket >= buckets):
                bits, count = read_message(body, np.uint8, np.int64)
                early.append(np.unpackbits(bits, count=int(count[0])).astype(bool))
            count = pieces.high - pieces.low
            size = count[first]
            spot = ranges((np.cumsum(size) - size)[same], count)
            later = ids[pieces.text] > ids[pieces.text[first]][same]  # the block itself has an earlier copy
            gone = ranges(pieces.low, count)[np.concatenate(early)[spot] | np.repeat(later, count)]
            np.add.at(change, gone, 1)
            np.add.at(change, gone + LENGTH, -1)
        removed = np.cumsum(change)[:-1] > 0
        runs, kept = [], []
        for low, high in pairwise(block.first):
            inside = np.zeros(high - low + 2, np.int8)
            inside[1:-1] = removed[low:high]
            runs.append(np.flatnonzero(np.diff(inside)))
            kept.append(block.data[low:high][~removed[low:high]].tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(block.ids, pa.int64()), pa.array(np.diff(block.first), pa.int64()),
             pa.array(runs, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"])

    anchors = answered(each_block(blocks, ask_anchors, ANSWER), shared_anchors).checkpoint()
    windows = answered(each_block(blocks, ask_pieces, ANSWER, anchors), earlier_windows)
    both = anchors.unionByName(windows.withColumn("bucket", F.col("bucket") + buckets))
    return each_block(blocks, finish, "doc_id long, n_bytes long, removed array<long>, kept binary", both)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    runs = F.transform("removed", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", F.aggregate(runs, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
