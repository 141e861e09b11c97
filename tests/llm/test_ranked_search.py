"""Ranked search against scores of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from quarry.llm import ranked_search


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def brute(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    bags = {i: Counter(terms(t)) for i, t in docs}
    known = [b for b in bags.values() if b]
    n, total, seen = len(known), sum(b.total() for b in known), Counter(t for b in known for t in b)
    out = []
    for item, text in set(items):
        scored = []
        for i, bag in bags.items():
            m = 75 + 25 * bag.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * seen[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if bag[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scored)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("top", [1, 4, 1000])
def test_ranking_equals_scores_of_all_documents(spark, docs, texts, top, monkeypatch):
    monkeypatch.setattr(ranked_search.index_documents, "__defaults__", (3000,))  # many shards
    items = [(i, f"{(t or '')[:200]} {(t or '')[:30]}") for i, t in texts.items() if i % 6 == 0]
    items += [(-1, None), (-2, ""), (-3, "unknownterm"), (-4, "漢字 OK"), items[0]]
    made = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.rank_documents(docs, made, top, query_bytes=2000).collect()
    assert sorted(map(tuple, found), key=str) == brute(list(texts.items()), items, top)


def test_registered_columns_and_ties(spark, tmp_path):
    long = "common " * 300_000  # a made-up text far longer than the others
    docs = [(k, "Common words") for k in range(40)] + [(50, long + "rare"), (51, None), (52, " -- ")]
    items = [(7, "common WORDS words"), (8, "rare")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = ranked_search.documents_for_items(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute(docs, items, 20)


def test_empty_tables_find_nothing(docs):
    items = docs.selectExpr("doc_id as item_id", "text")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
