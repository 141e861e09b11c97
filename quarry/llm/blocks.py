"""Blocks of texts that ask shared questions: the exchange beneath substring removal and scoring.

Texts are packed into compressed blocks.  A block asks each bucket once for
everything that it wants to know there (distinct keys only, so a key that occurs in a
third of all texts costs one entry per block), a bucket answers all blocks together, and
each block gets its answers back.  Only buckets that own one of its keys get a message, so
there are never more messages than keys.  Work spreads over blocks and buckets, whose sizes
do not grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import slices, text_buffer
from quarry.session import checkpoint_root

BLOCK_BYTES = 4 << 20
BUCKET_TEXT = 24 << 20  # bytes of text for each bucket
ANSWER = "bucket int, block long, body binary"
SHORT = 256  # bytes; shorter messages are not worth compressing


def squeeze(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed byte string."""
    batch = pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.large_binary()) for a in arrays],
                                       names=[str(k) for k in range(len(arrays))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def expand(body: bytes, *kinds: type) -> list[np.ndarray]:
    """The arrays of ``squeeze``, with the given element types."""
    batch = pa.ipc.open_stream(body).read_next_batch()
    return [np.frombuffer(c[0].as_buffer(), k) for c, k in zip(batch.columns, kinds, strict=True)]


def write_message(*arrays: np.ndarray) -> bytes:
    """Arrays as a message: four bytes for the size of each, then their bytes."""
    body = b"".join(a.tobytes() for a in arrays)
    if len(body) > SHORT:
        body = pa.compress(body, "zstd", asbytes=True)
    return np.array([a.nbytes for a in arrays], np.uint32).tobytes() + body


def read_message(message: bytes, *kinds: type) -> list[np.ndarray]:
    """The arrays of ``write_message``, with the given element types."""
    ends = np.cumsum(np.frombuffer(message, np.uint32, len(kinds)), dtype=np.int64).tolist()
    body = message[4 * len(kinds):]
    if ends[-1] > SHORT:
        body = pa.decompress(body, ends[-1], "zstd", asbytes=True)
    return [np.frombuffer(body[a:b], k) for a, b, k in zip([0, *ends], ends, kinds)]


class Block:
    """Texts of one block: their ids and flags, all bytes, and where each text begins."""

    def __init__(self, row: dict):
        self.number, self.ids = row["block"], row["ids"]
        self.flags = np.array(row["flags"], bool)
        size, self.data = expand(row["texts"], np.int64, np.uint8)
        self.first = np.concatenate([[0], np.cumsum(size)])


def pack_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack ``doc_id``, ``text`` and ``flag`` into blocks, kept in the shared checkpoint folder.

    A null text becomes an empty one.  A text longer than a block has a block of its own.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", block_bytes)):
            data, first = text_buffer(batch.column("text"))
            yield pa.RecordBatch.from_pylist([{
                "block": base + number, "ids": batch.column("doc_id").to_pylist(),
                "flags": batch.column("flag").to_pylist(), "texts": squeeze(np.diff(first), data)}],
                schema=pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())),
                                  ("flags", pa.list_(pa.bool_())), ("texts", pa.binary())]))

    checkpoint_root(docs.sparkSession)
    return (docs.select("doc_id", "text", "flag")
            .mapInArrow(pack, "block long, ids array<long>, flags array<boolean>, texts binary").checkpoint())


def bucket_count(docs: DataFrame, bucket_text: int = BUCKET_TEXT) -> int:
    """Buckets for this much text, so that a bucket's share stays the same at every size."""
    return int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bucket_text) + 8


def each_block(blocks: DataFrame, work: Callable, schema: str, answers: DataFrame | None = None) -> DataFrame:
    """Map ``work(block, answers)`` over all blocks; it returns a record batch.

    ``answers``: (bucket, body) of all rows of ``answers`` for the block, by bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                got = sorted((a["bucket"], a["body"]) for a in row.get("answers") or ())
                yield work(Block(row), got)

    if answers is not None:
        held = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "body")).alias("answers"))
        blocks = blocks.join(held, "block", "left")
    return blocks.mapInArrow(run, schema)


def request_rows(block: int, write: Callable[..., bytes], *places: np.ndarray) -> pa.RecordBatch:
    """What a block asks, one row for each bucket that owns a key.

    ``places``: the sorted buckets of the keys of each kind; ``write`` makes a message from one slice of each kind.
    """
    buckets = np.unique(np.concatenate(places))
    own = [map(slice, np.searchsorted(p, buckets).tolist(), np.searchsorted(p, buckets, "right").tolist())
           for p in places]
    bodies = [write(*slices_) for slices_ in zip(*own, strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int32()), pa.array(np.full(len(bodies), block), pa.int64()),
         pa.array(bodies, pa.binary())], names=["bucket", "block", "body"])


def answered(requests: DataFrame, answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Give all bodies sent to a bucket to ``answer``, and send each block its answer."""
    def run(group: pa.Table) -> pa.Table:
        return group.set_column(group.column_names.index("body"), "body",
                                pa.array(answer(group.column("body").to_pylist()), pa.binary()))

    return requests.groupBy("bucket").applyInArrow(run, ANSWER)
