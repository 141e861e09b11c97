"""N-gram Jaccard join: documents whose sets of word shingles overlap by 80 % or more.

Adaptive multi-match prefixes.  The shingles of a document are ordered from rare to
frequent.  Two similar sets share at least ``level`` shingles among the first
``size - least overlap + level`` of each.  The longer prefix of a higher level costs
more to look up but leaves fewer pairs to verify; every document takes
the level with the lowest estimated cost.  Pairs that share enough prefix
shingles are verified on their whole sets.

* Frequencies come from a sketch of fixed size that counts all documents.  It only
  orders shingles, so its errors cost time, never a link.
* Documents with equal sets are joined first and go on as one.
* Every set also has a histogram of its hashes.  Two histograms differ by no more than the sets
  do, which rules out nearly all pairs that only share a passage before whole sets are read.
* The documents that share a shingle are first compared with one of them (the one with
  the fewest rarer shingles).  Whatever that ties together needs no further
  comparison; the pairs left between groups are then all checked, but for those whose rarest
  common shingle has too few others behind it.  A large group of near copies so takes about
  one comparison per document and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.text import Words, mix, ngram_hashes, slices, words_of
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
LEVELS = 4
SKETCH_BITS, PART_BITS = 20, 12  # counters of the sketch; counters in a row of it
BINS = 256  # of a set's histogram
BITMAP = 32768  # bits in one of Spark's bitmaps
MOST_BITMAPS = 8192


def shingle_sets(words: Words, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text begins.

    A text with fewer than ``n`` words has its whole word sequence as its only shingle.
    """
    count = np.diff(words.first)
    grams = ngram_hashes(words.hash, n)
    text = np.repeat(np.arange(len(count)), count)[:len(grams)]
    inside = np.arange(len(grams)) + n <= words.first[1:][text]
    text, grams = text[inside], grams[inside]
    for size in range(1, n):
        short = np.flatnonzero(count == size)
        text = np.concatenate([text, short])
        grams = np.concatenate([grams, ngram_hashes(words.hash, size)[words.first[short]] + np.uint64(size)])
    order = np.argsort(grams)
    order = order[np.argsort(text[order], kind="stable")]
    text, grams = text[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Sketch of the number of documents with each shingle: a counter per value of its low bits.

    Tasks count their own documents; the counters are added up in parts.  The size
    of what reaches the driver and the tasks is fixed (4 MB).
    """
    parts, size = 1 << (SKETCH_BITS - PART_BITS), 1 << PART_BITS

    def rows(counts: np.ndarray, part: list[int]) -> pa.RecordBatch:
        held = [c.astype(np.uint64).tobytes() for c in counts]
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(held, pa.binary())],
                                          names=["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(parts * size, np.int64)
        for batch in slices(batches, "text"):
            grams, _ = shingle_sets(words_of(batch.column("text")))
            total += np.bincount((grams & np.uint64(len(total) - 1)).astype(np.int64), minlength=len(total))
        if total.any():
            yield rows(total.reshape(parts, size), list(range(parts)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint64)
        if total:
            yield rows(np.array(list(total.values())), list(total))

    schema = "part int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    out = np.zeros((parts, size), np.uint64)
    for row in summed.collect():  # one row per part
        out[row["part"]] = np.frombuffer(row["counts"], np.uint64)
    return out.ravel()


def prefixes(grams: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix shingles of every set from rare to frequent, where each prefix begins, and its level."""
    size = np.diff(first)
    seen = counts[grams & np.uint64(len(counts) - 1)]
    text = np.repeat(np.arange(len(size)), size)
    order = np.argsort(seen, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    others = np.maximum(seen[order].astype(np.float64) - np.median(counts) - 1, 0)
    upto = np.concatenate([[0.0], np.cumsum(others)])
    overlap = -(-PERCENT * size // 100)
    best, level = np.full(len(size), np.inf), np.ones(len(size), np.int64)
    for k in range(1, LEVELS + 1):
        end = size - overlap + k
        meets = upto[first[:-1] + np.minimum(end, size)] - upto[first[:-1]]
        # Looking up a shingle and each document under it, then verifying at most meets / k pairs.
        cost = np.where(k <= overlap, 4 * end + meets + meets / k * (20 + size / 50), np.inf)
        level = np.where(cost < best, k, level)
        best = np.minimum(cost, best)
    length = np.where(size > 0, size - overlap + level, 0)
    keep = np.arange(len(grams)) - first[text] < length[text]
    return grams[order][keep], np.concatenate([[0], np.cumsum(length)]), level


def _signatures(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per row: set size, a 128-bit fingerprint and the histogram of the set, the level and the prefix."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, first = shingle_sets(words_of(batch.column("text")))
            prefix, begin, level = prefixes(grams, first, counts)
            prints = []
            for salt in (0x1F3D, 0x2B6A7):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(salt)))])
                prints.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
            texts = len(first) - 1
            bins = np.repeat(np.arange(texts), np.diff(first)) * BINS + (grams >> np.uint64(56)).astype(np.int64)
            bins = np.minimum(np.bincount(bins, minlength=texts * BINS), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), *prints,
                 pa.array([row.tobytes() for row in bins.reshape(texts, BINS)], pa.binary()), pa.array(level, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(prefix.view(np.int64)))],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bins", "level", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print_a long, print_b long, bins binary, "
        "level int, prefix array<long>")


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by shingle without those whose shingle no other row has."""
    held, tied = None, False  # the last row so far, and whether the one before it has its shingle
    for batch in batches:
        if not batch.num_rows:
            continue
        grams = batch.column("gram").to_numpy()
        if held is not None and (tied or held.column("gram")[0].as_py() == grams[0]):
            yield held
        same = grams[1:] == grams[:-1]
        joined = held is not None and held.column("gram")[0].as_py() == grams[0]
        before = np.concatenate([[joined], same])
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(before[:-1] | same))
        held, tied = batch.slice(batch.num_rows - 1), bool(before[-1])
    if held is not None and tied:
        yield held


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, grams): whole shingle sets of the documents whose id is in ``wanted``.

    A bitmap of hashed ids, limited to 32 MB, keeps nearly all other texts out of the join.
    """
    number = wanted.count()
    maps = int(min(MOST_BITMAPS, max(16, number * 16 // BITMAP + 1)))
    bits = maps * BITMAP
    place = F.pmod(F.xxhash64("id"), F.lit(bits)) + 1
    rows = (wanted.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("map"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect())
    held = np.zeros((maps + 1, BITMAP // 8), np.uint8)
    for row in rows:  # at most MOST_BITMAPS rows of 4 KB
        held[row["map"] - 1] = np.frombuffer(row["bits"], np.uint8)
    held = held.ravel()

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy()
            batch = batch.filter(pa.array((held[at >> 3] >> (at & 7) & 1).astype(bool)))
            for part in slices([batch], "text"):
                grams, first = shingle_sets(words_of(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)],
                                                 pa.binary())], names=["id", "grams"])

    found = (docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
             .withColumn("at", place - 1).mapInArrow(collect_sets, "id long, grams binary"))
    return found.join(wanted, "id", "left_semi").repartition("id").distinct()  # so joins by id move the sets no further


def _possible(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b) without those whose histograms differ by more than similar sets can."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
                           for c in ("left", "right"))
            apart = np.abs(left - right).sum(1, dtype=np.int64)
            most = (100 - PERCENT) * batch.column("sizes").to_numpy() // (100 + PERCENT)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= most))

    about = (signed.where("n_shingles > 0 and doc_id is not null").select("doc_id", "n_shingles", "bins")
             .repartition("doc_id").distinct())  # so joins by id move the histograms no further
    left = about.select(F.col("doc_id").alias("a"), F.col("bins").alias("left"), F.col("n_shingles").alias("size"))
    right = about.select(F.col("doc_id").alias("b"), F.col("bins").alias("right"), F.col("n_shingles").alias("other"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right", (F.col("size") + F.col("other")).alias("sizes"))
            .mapInArrow(compare, "a long, b long").distinct())


def _similar(pairs: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    pairs = _possible(pairs, signed).checkpoint()
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    return _verified(pairs, _sets_of(docs, ids)).checkpoint()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, keep = batch.column("left"), batch.column("right"), []
            for x, y in zip(left, right, strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= PERCENT * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(check, "a long, b long"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    ``n_shingles`` is the size of the set of five-word shingles (A-Z count as a-z) and
    ``component_id`` the smallest id reachable over links between sets of which at
    least 80 % of the union is shared.  Null, empty and blank texts have no shingles and
    are linked with nothing.  Rows that repeat an id are taken as one document
    in links; a null id stays alone with a null component.
    """
    checkpoint_root(docs.sparkSession)
    signed = _signatures(docs, shingle_frequencies(docs)).checkpoint()
    prints = ["print_a", "print_b", "n_shingles"]
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy(*prints)
               .agg(F.min("doc_id").alias("id"),
                    F.min_by(F.struct("level", "prefix"), "doc_id").alias("own")))
    entries = classes.select("id", F.posexplode("own.prefix").alias("pos", "gram")).select("gram", "id", "pos")
    shared = (entries.repartition("gram").sortWithinPartitions("gram").mapInArrow(_shared_only, entries.schema)
              .join(classes.select("id", F.col("n_shingles").alias("size"), "own.level"), "id").checkpoint())
    near = F.expr(f"100 * least(size, other_size) >= {PERCENT} * greatest(size, other_size)")
    pivot = shared.groupBy("gram").agg(F.min(F.struct("pos", "id", "size")).alias("pivot"))
    first = (shared.join(pivot, "gram").select("id", "size", F.col("pivot.id").alias("other"),
                                               F.col("pivot.size").alias("other_size"))
             .where((F.col("id") != F.col("other")) & near)
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct().checkpoint())
    links = _similar(first, signed, docs)

    # What is left: pairs between groups that are not tied yet.  Members of a shingle's most
    # frequent group meet only the others, never each other.
    group = connected_components(links)
    tied = (shared.join(group, F.col("id") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "id")).drop("node"))
    sizes = tied.groupBy("gram", "component").count()
    mixed = (sizes.groupBy("gram").agg(F.count("*").alias("groups"), F.max_by("component", "count").alias("main"))
             .where("groups > 1").drop("groups"))
    open_ = tied.join(mixed, "gram").checkpoint()
    outside = open_.where("component <> main")
    other = open_.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "pos", "component", "main")])
    # At the rarest shingle that two sets share, all that they share lies behind its place in either.
    enough = F.expr(f"{100 + PERCENT} * least(size - pos, other_size - other_pos) >= {PERCENT} * (size + other_size)")
    met = (outside.join(other, "gram").where("component <> other_component").where(near).where(enough)
           .where("other_component = other_main or id < other_id")
           .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())
    prefix = open_.groupBy("id", "level").agg(F.collect_list("gram").alias("grams"))
    second = (met.join(prefix.toDF("a", "level", "grams"), "a").join(prefix.toDF("b", "other_level", "other_grams"), "b")
              .where(F.size(F.array_intersect("grams", "other_grams")) >= F.least("level", "other_level"))
              .select("a", "b").join(first, ["a", "b"], "left_anti"))
    links = links.unionByName(_similar(second, signed, docs))

    components = connected_components(links)
    named = (classes.select(*prints, "id").join(components, F.col("id") == F.col("node"), "left")
             .select(*prints, F.coalesce("component", "id").alias("component_id")))
    return (signed.select("doc_id", *prints).join(named, prints, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document's shingle set and the smallest id among its near duplicates."""
    return similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
