"""Merkle manifest against a tree that is built level by level."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict, more: int = 0) -> str:
    row = row | {"n_chars": None if row["n_chars"] is None else row["n_chars"] + more}
    texts = [None if row[c] is None else str(row[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return h(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(nodes: list[str], fanout: int = 2) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every node the digests before and after it on its way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            first = at - at % fanout
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fanout])))
        nodes = [h(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], paths


def expected(rows: list[dict], fanout: int = 2) -> dict:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {x: sorted((r for r in rows if r["lang"] == x), key=lambda r: r["doc_id"]) for x in langs}
    trees = {x: tree([leaf(r) for r in own], fanout) for x, own in groups.items()}
    root, upper = tree([trees[x][0] for x in langs], fanout)
    return {r["doc_id"]: (leaf(r), trees[x][0], root, path + above)
            for x, above in zip(langs, upper, strict=True) for r, path in zip(groups[x], trees[x][1], strict=True)}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    langs = [None, "", "en", "en", "en", "de", "ß"]
    made = [{"doc_id": 3 * k, "source": None if k % 5 == 0 else f"s{k % 3}", "lang": langs[k % 7],
             "n_chars": None if k % 4 == 0 else k, "text": None if k % 6 == 0 else "é" * (k % 9)} for k in range(150)]
    return [*made, {"doc_id": 1, "source": "x", "lang": "alone", "n_chars": 1, "text": "long " * 50_000}]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize(("fanout", "levels"), [(2, 10), (2, 2), (3, 1)])
def test_proofs_equal_a_tree_built_level_by_level(spark, rows, fanout, levels):
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).withColumn("root", F.lit("clash"))
    leaves = docs.withColumn("leaf", manifest.row_digest([F.col(c) for c in manifest.LEAF_COLUMNS]))
    found = manifest.build_manifest(leaves, fanout, levels).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found} == expected(rows, fanout)
    assert len(found) == len(rows)


def test_tampered_documents_are_noticed(spark, rows, tmp_path):
    spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in manifest.verified_documents(spark, str(tmp_path)).collect()}
    for row in rows:
        own, subroot, root, path = expected(rows)[row["doc_id"]]
        changed = zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
        node = leaf(row, int(changed))
        for before, after in path:
            node = h(before, node, after)
        r = found[row["doc_id"]]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (own, subroot, root, h(*(b + a for b, a in path)))
        assert (r["folded_root"], r["verified"]) == (node, not changed or row["n_chars"] is None)


def test_repeated_rows_and_empty_tables(spark):
    leaves = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, None, "b"), (None, None, "c")],
                                   "doc_id long, lang string, leaf string")
    found = sorted((r["leaf"], r["root"]) for r in manifest.build_manifest(leaves).collect())
    assert found == [(x, h(h("b", "c"), h("a", "a"))) for x in "aabc"]
    assert manifest.build_manifest(leaves.limit(0)).count() == 0
