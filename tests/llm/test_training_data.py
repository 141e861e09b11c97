"""Operators against brute force, exact round trips and held-out documents, on small made-up tables."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (blocks, decontaminate, jaccard, language_model, mixing, quality, sharding, substrings,
                        token_files, url_filter)
from quarry.llm.components import connected_components


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_suffixes_sort_like_their_strings():
    data = np.random.default_rng(1).integers(97, 99, 2500).astype(np.uint8)
    raw, starts = data.tobytes(), np.arange(2400)
    order = substrings.sort_suffixes(data, starts)
    assert [raw[i:i + 50] for i in order] == sorted(raw[i:i + 50] for i in starts)


def test_repeated_passages_go(docs, texts):
    first, expected = {}, {}
    for i, text in texts.items():
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 49):
            if first.setdefault(raw[p:p + 50], i) < i:
                gone[p:p + 50] = [True] * 50
        expected[i] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    found = {r["doc_id"]: bytes(r["kept"]) for r in substrings.remove_repeated_passages(docs).collect()}
    assert found == expected


def test_shards_are_even_gapless_and_repeatable(docs):
    rows = docs.unionByName(docs.limit(5))
    first, second = (sharding.shard_rows(rows, shards=7).select("doc_id", "shard", "slot").collect() for _ in range(2))
    by_shard = defaultdict(list)
    for r in first:
        by_shard[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in by_shard.values()]
    assert sum(sizes) == rows.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert sorted(first) == sorted(second)
    assert sharding.shard_rows(docs.limit(0)).count() == 0


def test_shards_hold_whole_documents(spark, docs, tmp_path):
    # Made-up long texts, far larger than the others.
    long = spark.createDataFrame([(1000 + k, f"{k} long " * 400_000) for k in range(5)], "doc_id long, text string")
    rows = docs.unionByName(long, allowMissingColumns=True).drop("shard")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.sharded_documents(spark, str(tmp_path))
    files = found.inputFiles()
    assert {re.search(r"/shard=(\d+)/", f)[1] for f in files} == {str(k) for k in range(sharding.SHARDS)}
    stored = spark.read.parquet(*files).select(*rows.columns)
    assert stored.exceptAll(rows).count() == rows.exceptAll(stored).count() == 0
    expected = {r["doc_id"]: (r["text"] or "").encode() for r in rows.collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found.collect()} == {
        i: (len(t) + 8, zlib.crc32(t)) for i, t in expected.items()}


def test_byte_probabilities_sum_to_one():
    data = np.frombuffer(b"abracadabra" * 9, np.uint8).astype(np.uint64)
    order = language_model.ORDER
    grams = np.zeros(len(data) - order, np.uint64)
    for k in range(order + 1):
        grams = (grams << np.uint64(8)) | data[k:k + len(grams)]
    keys, counts = np.unique(grams, return_counts=True)
    pairs = np.bincount((grams & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
    trie = language_model.build_trie(keys, counts, pairs)
    for context in (b"abrac", b"xxxra", b"zzzzz"):
        base = np.uint64(int.from_bytes(context[-order:], "big") << 8)
        chances = language_model.log_probabilities(trie, base + np.arange(256, dtype=np.uint64))
        assert abs((10.0 ** chances).sum() - 1) < 1e-9


def test_base_scores_match_smoothed_word_frequencies(docs, texts):
    scored = language_model.score_texts(docs.withColumn("flag", F.col("doc_id") % 3 != 0)).collect()
    tokens = {i: [*words(t), None] for i, t in texts.items()}
    seen = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total = sum(seen.values())
    for r in scored:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    assert len(scored) == len(texts)


def test_urls_follow_rules_then_templates(spark):
    urls = [(None, "", "", None), ("no scheme", "", "", None), ("http://A.Org/x?q#f", "a.org", "/x", "org/"),
            ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
            ("https://www.example.org/es/9#t", "www.example.org", "/es/9", "example.org/es/"),
            ("http://notexample.org/es/9", "notexample.org", "/es/9", "org/"), ("http://b.com/de/", "b.com", "/de/", "com/de/"),
            ("http://b.com", "b.com", "", None)]
    urls += [(f"http://spam.com/de/{k}", "spam.com", f"/de/{k}", "com/de/") for k in range(60)]
    urls += [("http://spam.com/buy/1", "spam.com", "/buy/1", None)]
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in enumerate(urls)], "page_id long, url string, path string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(len(urls))] == [u[1:] for u in urls]
    assert [found[i]["verdict"] for i in (2, 3, 4, 5, 6, len(urls) - 1)] == ["allow", "block", "block", "allow", "block", "block"]


def test_sources_meet_their_targets(docs, texts):
    mixed = mixing.mix_sources(docs).collect()
    size = {i: len(words(t)) for i, t in texts.items()}
    by_source = defaultdict(list)
    for r in mixed:
        assert r["size"] == size[r["doc_id"]] and r["taken"] <= 2 * r["size"]
        by_source[r["source"]].append(r)
    names = sorted(by_source, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    total = {s: sum(r["size"] for r in rows) for s, rows in by_source.items()}
    left, open_, target = 1.5 * sum(total.values()), set(names), {}
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * total[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * total[s] for s in full}
        left, open_ = left - sum(2 * total[s] for s in full), open_ - full
    for s, rows in by_source.items():
        assert rows[0]["target"] == pytest.approx(target[s]) and abs(sum(r["taken"] for r in rows) - target[s]) <= 1
    written = defaultdict(list)
    for r in mixing.repeat_documents(mixing.mix_sources(docs.drop("size"))).collect():
        assert r["text"] == texts[r["doc_id"]]
        written[r["source"]].append(r["doc_id"])
    for s, rows in by_source.items():
        copies = Counter(written[s])
        parts = [r for r in rows if r["size"] and r["taken"] % r["size"]]
        assert len(parts) <= 1 and all(copies[r["doc_id"]] * r["size"] == r["taken"] for r in rows if r["size"] and r not in parts)
        assert abs(sum(size[i] for i in written[s]) - target[s]) <= max((r["size"] / 2 for r in parts), default=0) + 1


def test_documents_without_words_stay_in_the_mix(spark):
    # Made-up sources: a is taken in part, b twice, and c has no words at all.
    rows = [(i, "a", " " if i % 2 else "some words here") for i in range(4000)]
    rows += [(i, "b", None if i % 2 else "two words") for i in range(4000, 4020)] + [(5000, "c", "")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), budget_share=0.5)
    found = Counter((r["source"], bool((r["text"] or "").strip())) for r in mixing.repeat_documents(mixed).collect())
    assert found["b", False] == found["b", True] == 20 and found["c", False] == 1
    assert 900 < found["a", True] < 1100 and 900 < found["a", False] < 1100


@pytest.mark.parametrize("bits", [3, 11, 16, 17])
def test_packed_tokens_round_trip(bits):
    tokens = np.random.default_rng(bits).integers(0, 1 << bits, 3 * token_files.BLOCK + 5).astype(np.uint32)
    segment = token_files.Segment(token_files.write_segment(np.array([4, 9]), np.array([0, 70, len(tokens)]), tokens, bits))
    for start, end in ((0, 0), (0, 1), (4000, 9000), (len(tokens) - 2, len(tokens))):
        assert (segment.tokens(start, end) == tokens[start:end]).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_hold_what_the_tokenizer_says(spark, docs, texts, tmp_path, name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    token_files.write_token_files(docs, str(tmp_path / "tokens"), definition, end=2)
    found = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    tokenizer, before = Tokenizer.from_str(definition), 0
    for r, text in zip(found, texts.values(), strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["start"], np.frombuffer(r["tokens"], "<u4").tolist()) == (before, expected)
        before += len(expected)


def test_near_duplicates_are_all_linked(docs, texts):
    sets = {}
    for i, text in texts.items():
        own = words(text)
        sets[i] = {tuple(own[k:k + 5]) for k in range(len(own) - 4)} or ({tuple(own)} if own else set())
    group = {i: i for i in texts}

    def root(i: int) -> int:
        return i if group[i] == i else root(group[i])

    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), root(i)) for i in texts}


def test_rows_that_share_an_id_keep_their_texts(spark):
    # Made-up texts: id 2 has a copy of document 1, a text of its own, and that text again.
    first, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    rows = [(1, first), (2, first), (2, other), (2, other), (3, other), (4, None), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert Counter(map(tuple, found)) == Counter([(1, first), (2, other), (4, None), (None, first)])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 100), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 102: 100}


def test_benchmark_passages_are_found(spark, docs, texts):
    source = [t for t in texts.values() if t and len(t) > 200][:6]
    items = [(k, " ".join(t.split(" ")[3:17]).upper()) for k, t in enumerate(source)] + [(50, "one"), (51, None), (52, " - "), (50, "漢字")]
    found = decontaminate.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for k, text in items:
        own = re.findall(pattern, lower(text))
        n = min(10, len(own))
        for p in range(len(own) - n + 1 if own else 0):
            windows[tuple(own[p:p + n])].add(str(k))
    for r in found:
        own, hit, ids = re.findall(pattern, lower(texts[r["doc_id"]])), set(), set()
        for window, owners in windows.items():
            for p in range(len(own) - len(window) + 1):
                if tuple(own[p:p + len(window)]) == window:
                    hit |= set(range(p, p + len(window)))
                    ids |= owners
        runs = r["hit_runs"]
        assert {w for a, b in zip(runs[::2], runs[1::2], strict=True) for w in range(a, b)} == hit
        assert (r["n_words"], r["hit_items"]) == (len(own), sorted(ids))


def test_quality_is_learned(spark, docs):
    # Made-up documents: bad ones carry signs behind their words.
    good = [(i, " ".join(f"word{(i * k) % 97}" for k in range(60)), 1) for i in range(1, 150)]
    bad = [(i, " ".join(f"word{(i * k) % 97}%%%" for k in range(60)), 0) for i in range(150, 300)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    net = quality.fit_quality(rows.drop("quality"), rows.drop("text"), F.col("doc_id") % 5 != 0)
    held_out = quality.score_quality(rows, net).where("doc_id % 5 = 0").collect()
    assert all((r["quality_score"] > 0.5) == (r["quality"] == 1) for r in held_out)
    scores = [r["quality_score"] for r in quality.score_quality(docs, net).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.fit_quality(rows.drop("quality"), rows.drop("text").limit(0)) is None


def test_blocks_send_no_empty_messages():
    keys = np.array([5, 6, 9, 20], np.uint64)
    rows = blocks.request_rows(3, lambda k, w: blocks.write_message(keys[k], keys[w]),
                               np.array([1, 1, 7, 90_000]), np.array([7, 8, 8, 8]))
    assert rows.column("bucket").to_pylist() == [1, 7, 8, 90_000]
    read = [[a.tolist() for a in blocks.read_message(b, np.uint64, np.uint64)] for b in rows.column("body").to_pylist()]
    assert read == [[[5, 6], []], [[9], [5]], [[], [6, 9, 20]], [[20], []]]
    assert max(map(len, rows.column("body").to_pylist())) <= 8 + 3 * 8


def test_long_messages_round_trip():
    long, odd = np.arange(5000), np.array([True, False, True])
    got = blocks.read_message(blocks.write_message(odd, long), np.bool_, np.int64)
    assert got[0].tolist() == odd.tolist() and got[1].tolist() == long.tolist()
