"""Anchored parsers against plain patterns, on made-up personal data."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from quarry.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(text: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", text)]
    total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
    return 16 <= len(digits) <= 19 and total % 10 == 0


VALID = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")), "card": luhn,
         "phone": lambda s: 8 <= len(re.sub(r"\D", "", s)) <= 15}


def plain(text: str) -> list[tuple[str, int, int]]:
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if VALID[k](m[0])]


def test_base_kinds_equal_plain_patterns():
    rng = random.Random(3)
    pieces = ["a", "@", ".", "1", "25", "7", " ", "-", "+", "(", "é", "_", "4444", "@b.c", "1.2.3.4", "://", "iban", "漢"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 40)))
        assert [s for s in personal_data.find_spans(text) if s[0] in PATTERNS] == plain(text), text


def test_accounts_and_addresses_with_users():
    # Made-up addresses and account numbers.
    text = "go to https://bob:pw@host.example/x, Account: AB-12345 or IBAN DE89 3704 0044 0532 0130 00; accounting: x1234"
    found = {text[a:b]: kind for kind, a, b in personal_data.find_spans(text)}
    assert found == {"https://bob:pw@host.example": "url", "pw@host.example": "email", "AB-12345": "account",
                     "DE89 3704 0044 0532 0130 00": "account"}
    assert personal_data.masked(text, personal_data.find_spans(text)).startswith("go to [url]/x, Account: [account] or")
    assert personal_data.find_spans("see https://host.example/a, account: none, IBAN DE00 1234") == []


def test_documents_keep_their_rows(spark, tmp_path):
    # Made-up texts; the long one repeats the first characters of patterns.
    texts = [None, "", "é me@a.example 10.0.0.1", "a" * 500_000 + "@" + "1 " * 300_000, "x +1 (555) 010-9999", "x +1 (555) 010-9999"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as masked_text")
    found = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == texts
    assert [r["masked_text"] for r in found][:3] == [None, "", "é [email] [ip]"]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r in personal_data.document_personal_data(spark, str(tmp_path)).collect():
        base = plain(texts[r["doc_id"]] or "") if r["doc_id"] != 3 else []
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in base) for k in PATTERNS]
        assert (r["base_sha256"], r["spans"]) == (sha256(listed.encode()).hexdigest(), listed)
