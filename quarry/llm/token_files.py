"""Token files: documents as token ids, each id packed into the fewest bits that the vocabulary needs.

A token file is a table of segments.  A segment is one byte string that can be read
alone: a header, the ids of its documents, the number of the first token of each, the byte offset
of every block of ``BLOCK`` tokens, and the packed blocks.  Fixed widths and block
offsets let numpy unpack whole blocks at once and read any range of tokens without the
ones before it.  Segments are written in ascending document order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.text import BYTE_VALUES, byte_table, mix, prefix_hashes, slices, span_hashes, text_buffer
from quarry.session import run_folder
from quarry.sources.tables import read_table

MAGIC = 0x314B4F54  # "TOK1"
BLOCK = 4096  # tokens; a multiple of 8, so that every block ends with a full byte
PART_BYTES = 32 << 20  # of text in one part of a token file
NO_ID = np.iinfo(np.int64).min
PRINTABLE, LETTER = byte_table((0x21, 0x7E)), byte_table((0x41, 0x5A), (0x61, 0x7A))
MARKS = ".,"
MARK = byte_table(*((ord(m), ord(m)) for m in MARKS))
KNOWN_WORDS = 2_000_000  # whose tokens a Python process keeps, about 40 bytes each
CHECK_VALUES = mix(BYTE_VALUES)  # for a second hash of a word


def pack_tokens(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Token ids side by side with ``bits`` bits each, lowest bit first."""
    if bits == 16:
        return tokens.astype("<u2").view(np.uint8)
    spread = np.unpackbits(tokens.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little")


def unpack_tokens(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` token ids of packed ones."""
    if bits == 16:
        return packed[:2 * count].view("<u2").astype("<u4")
    spread = np.zeros((count, 32), np.uint8)
    spread[:, :bits] = np.unpackbits(packed, count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel()


def write_segment(doc_ids: np.ndarray, first: np.ndarray, tokens: np.ndarray, bits: int) -> bytes:
    """One segment: ``first`` has the number of the first token of each document and the number of all."""
    blocks = [pack_tokens(tokens[k:k + BLOCK], bits) for k in range(0, len(tokens), BLOCK)]
    at = np.cumsum([0, *map(len, blocks)])
    head = np.array([MAGIC, bits, len(doc_ids), len(blocks)], "<i8")
    return b"".join(x.tobytes() for x in (head, doc_ids.astype("<i8"), first.astype("<i8"), at.astype("<i8"), *blocks))


class Segment:
    """Reads one segment."""

    def __init__(self, data: bytes):
        magic, self.bits, docs, blocks = np.frombuffer(data, "<i8", 4)
        if magic != MAGIC:
            raise ValueError("not a segment of a token file")
        cut = 32 + 8 * np.cumsum([0, docs, docs + 1, blocks + 1])
        self.doc_ids, self.first, self.blocks = (np.frombuffer(data[a:b], "<i8") for a, b in zip(cut[:-1], cut[1:], strict=True))
        self.packed = np.frombuffer(data, np.uint8)[cut[-1]:]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Tokens ``start`` to ``end``; only the blocks that hold them are unpacked."""
        if start >= end:
            return np.zeros(0, "<u4")
        low, high = start // BLOCK, (end - 1) // BLOCK
        count = min((high - low + 1) * BLOCK, int(self.first[-1]) - low * BLOCK)
        found = unpack_tokens(self.packed[self.blocks[low]:self.blocks[high + 1]], int(self.bits), count)
        return found[start - low * BLOCK:end - low * BLOCK]


class KnownWords:
    """Tokens of words that were encoded before, found by two 64-bit hashes."""

    def __init__(self) -> None:
        self.hash, self.check = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.tokens, self.used = np.zeros(1 << 16, np.uint32), 0

    def append(self, tokens: np.ndarray, keep: bool = True) -> int:
        """Put tokens behind the kept ones and return where they start; without ``keep`` the next call replaces them."""
        start, end = self.used, self.used + len(tokens)
        if end > len(self.tokens):
            self.tokens = np.concatenate([self.tokens[:start], np.zeros(end, np.uint32)])
        self.tokens[start:end] = tokens
        self.used = end if keep else start
        return start

    def find(self, hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are known, and their places."""
        place = np.minimum(np.searchsorted(self.hash, hashes), max(len(self.hash) - 1, 0))
        if not len(self.hash):
            return np.zeros(len(hashes), bool), place
        return (self.hash[place] == hashes) & (self.check[place] == checks), place

    def add(self, hashes: np.ndarray, checks: np.ndarray, start: np.ndarray, count: np.ndarray) -> None:
        order = np.argsort(hashes)
        place = np.searchsorted(self.hash, hashes[order])
        for name, values in (("hash", hashes), ("check", checks), ("start", start), ("count", count)):
            setattr(self, name, np.insert(getattr(self, name), place, values[order]))


class Encoder:
    """Encodes many texts at once, each distinct word only once where the vocabulary allows it.

    Byte-level vocabularies split a text before every space that follows a printable ASCII character,
    and between an ASCII letter and a full stop or comma that such a space follows, whatever comes
    around it.  So the pieces between can be encoded apart, and words with and without such a mark are one.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        split = config.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                         and split.get("use_regex", True) and not config.get("normalizer"))
        vocabulary = self.tokenizer.get_vocab()
        self.marks = np.array([vocabulary.get(m, -1) for m in MARKS])
        self.by_piece &= bool((self.marks >= 0).all())
        self.bits = max(vocabulary.values()).bit_length()
        self.known = KnownWords()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of text behind a token
        for token, number in vocabulary.items():
            self.width[number] = len(token)

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.array([len(x) for x in found], np.int64)
        return np.concatenate([np.array(x, np.uint32) for x in found] or [np.zeros(0, np.uint32)]), count

    def _word_tokens(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of distinct words start among the known ones, and how many there are."""
        if len(self.known.hash) > KNOWN_WORDS:
            self.known = KnownWords()
        data, at = text_buffer(words)
        hashes, checks = (mix(span_hashes(prefix_hashes(data, v), at[:-1], at[1:])) for v in (BYTE_VALUES, CHECK_VALUES))
        seen, place = self.known.find(hashes, checks)
        start, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        start[seen], count[seen] = self.known.start[place[seen]], self.known.count[place[seen]]
        if not seen.all():
            data, at = text_buffer(words.filter(pa.array(~seen)))
            step = np.searchsorted(at, np.arange(0, len(data), 1 << 10))  # long texts are slow to encode
            ends = np.append(step, len(at) - 1)[1:]
            joined, _ = self._tokens([data[a:b].tobytes().decode() for a, b in zip(at[step], at[ends], strict=True)])
            begins = np.searchsorted(np.concatenate([[0], np.cumsum(self.width[joined])]), at)
            start[~seen], count[~seen] = begins[:-1] + self.known.append(joined), np.diff(begins)
            self.known.add(hashes[~seen], checks[~seen], start[~seen], count[~seen])
        return start, count

    def encode(self, data: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, each followed by ``end``, and the number of the first token of each."""
        texts = len(first) - 1
        edge = np.zeros(len(data) + 1, bool)  # of a text
        edge[first] = True
        if self.by_piece:
            cut = edge.copy()
            cut[1:-1] |= (data[1:] == 0x20) & PRINTABLE[data[:-1]]
            mark = np.zeros(len(data), bool)
            mark[1:] = MARK[data[1:]] & LETTER[data[:-1]] & cut[2:] & ~edge[2:] & ~edge[1:-1]
            cut[:-1] |= mark
            cut = np.flatnonzero(cut)
            mark = mark[cut[:-1]]
            alone = edge[cut[:-1]] | (edge[cut[1:]] & ~PRINTABLE[data[cut[1:] - 1]])
        else:
            cut = np.flatnonzero(edge)
            alone, mark = np.ones(len(cut) - 1, bool), np.zeros(len(cut) - 1, bool)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cut) - 1, [None, pa.py_buffer(cut.astype(np.int64)), pa.py_buffer(data)])
        own, own_count = self._tokens([x.decode("utf-8", "replace") for x in pieces.filter(pa.array(alone)).to_pylist()])
        shared = ~alone & ~mark
        words = pieces.filter(pa.array(shared)).dictionary_encode()
        word_start, word_count = self._word_tokens(words.dictionary)
        own_start = self.known.append(np.concatenate([own, [end], self.marks]).astype(np.uint32), keep=False)

        start, count = np.zeros(len(cut) - 1, np.int64), np.zeros(len(cut) - 1, np.int64)
        start[alone], count[alone] = np.cumsum(own_count) - own_count + own_start, own_count
        word = words.indices.to_numpy()
        start[shared], count[shared] = word_start[word], word_count[word]
        start[mark], count[mark] = own_start + len(own) + 1 + (data[cut[:-1][mark]] == ord(MARKS[1])), 1
        after = np.searchsorted(cut, first[1:])
        start, count = np.insert(start, after, own_start + len(own)), np.insert(count, after, 1)
        upto = np.concatenate([[0], np.cumsum(count)])
        tokens = self.known.tokens[np.arange(upto[-1]) - np.repeat(upto[:-1] - start, count)]
        return tokens, np.concatenate([[0], upto[after + np.arange(1, texts + 1)]])


_ENCODERS: dict[str, Encoder] = {}  # of this Python process


def write_token_files(docs: DataFrame, path: str, definition: str, end: int) -> None:
    """Encode ``text`` with a tokenizer definition (JSON text) and write token files to ``path``.

    ``end`` follows every document.  Documents are in ascending ``doc_id`` order, null ids first; a null
    text is an empty one; rows that repeat an id are documents of their own.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _ENCODERS:
            _ENCODERS[definition] = Encoder(definition)
        encoder, part = _ENCODERS[definition], TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text")):
            tokens, first = encoder.encode(*text_buffer(batch.column("text")), end)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            yield pa.RecordBatch.from_pylist([{"part": part, "number": number, "n_tokens": len(tokens),
                                               "segment": write_segment(ids, first, tokens, encoder.bits)}])

    parts = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "part long, number long, n_tokens long, segment binary").write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of every document; ``start`` counts all tokens before it."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, before in zip(batch.column("segment"), batch.column("before").to_pylist(), strict=True):
                segment = Segment(data.as_py())
                tokens = segment.tokens(0, int(segment.first[-1]))
                ids = pa.array(segment.doc_ids, mask=segment.doc_ids == NO_ID)
                lists = pa.array([tokens[a:b].tobytes() for a, b in zip(segment.first[:-1], segment.first[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(segment.first[:-1] + before), pa.array(np.diff(segment.first)), lists],
                    names=["doc_id", "start", "n_tokens", "tokens"])

    files = spark.read.parquet(path)
    sizes = files.select("part", "number", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("all"))  # one row per part
    parts = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("earlier"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    before = (sizes.withColumn("inside", inside).join(parts, "part")
              .select("part", "number", (F.col("earlier") + F.col("inside")).alias("before")))
    return (files.join(before, ["part", "number"]).select("segment", "before")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, tokens binary"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """Write all documents to token files below the warehouse and describe what they hold.

    ``tokenizer`` is the path of a definition; by default byte_bpe_50k.json in the folder
    that the environment variable TOKENIZER_DIR names.  ``ids_crc32`` is the checksum of a
    document's ids as little-endian 32-bit integers.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, definition, end)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
