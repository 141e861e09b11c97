"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds every place where personal data can be: at-signs, schemes,
plus signs, digits and the words that announce an identifier.  From there a parser for the kind
expands to both sides, up to the boundaries of the address or account, and validates what it
found.  Each parser reads a stretch of text once, so the work is linear even in texts
that repeat a pattern's first characters without end.

Base kinds, each without overlaps, the leftmost first:

- ``email``: local part, at-sign, domain with a dot;
- ``ip``: four numbers up to 255 with dots between;
- ``card``: 16 to 19 digits, blanks or hyphens between, with a right Luhn digit;
- ``phone``: a plus sign and 8 to 15 digits.

Beyond these:

- ``url``: an address with a scheme that names a user before its host;
- ``account``: an IBAN with right check digits, or an identifier with a digit in it behind a word
  such as ``account`` or ``passport`` and a colon, equals sign or number sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import slices
from quarry.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"
LOCAL_PART = LETTERS + DIGITS + "._%+-"
SCHEME = LETTERS + DIGITS + "+.-"
#: Words that announce an identifier.
CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "customer", "login", "username", "passport", "ssn")

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBER = re.compile(r"[0-9]++")
FOUR_NUMBERS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_AND_HOST = re.compile(r"[^\s/?#@\"<>]++@[^\s/?#@\"<>]++")
IBAN = re.compile(r"[\s:=#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
IDENTIFIER = re.compile(r"\s{0,2}[:=#]\s{0,2}[\"']?([A-Za-z0-9][A-Za-z0-9._-]{3,63})(?![A-Za-z0-9._-])")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text, kind in [("@", "email"), ("+", "phone"), ("://", "url"), *((d, "number") for d in DIGITS)]:
        found.add_word(text, (kind, len(text)))
    for cue in CUES:
        for text in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(text, ("account", len(text)))
    found.make_automaton()
    return found


ANCHORS = _anchors()


def is_card(text: str) -> bool:
    """16 to 19 digits whose weighted sum is a multiple of ten (Luhn)."""
    digits = [int(c) for c in text if c in DIGITS]
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """15 to 34 characters whose number form leaves 1 when divided by 97."""
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data by kind, then start; places count code points, end exclusive."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys([*KINDS, "number"], 0)  # first place that a parser has not used up

    for last, (kind, length) in ANCHORS.iter(text):
        at = last + 1 - length
        if kind == "number":
            if at < done["number"]:
                continue
            done["number"] = end = NUMBER.match(text, at).end()
            if at >= done["ip"] and text[end:end + 1] == "." and (m := FOUR_NUMBERS.match(text, at)):
                done["ip"] = m.end()
                if all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in m.groups())):
                    spans["ip"].append(m.span())
            if at >= done["card"] and (m := SPACED_DIGITS.match(text, at)):
                done["card"] = m.end()
                if 16 <= m.end() - at <= 37 and is_card(m[0]):
                    spans["card"].append(m.span())
        elif kind == "email":
            before = text[done["email"]:at]
            start = done["email"] + len(before.rstrip(LOCAL_PART))
            done["email"] = at + 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif kind == "phone":
            m = DIALLED.match(text, at)
            if m and 8 <= sum(c in DIGITS for c in m[0]) <= 15:
                spans["phone"].append(m.span())
        elif kind == "url":
            before = text[done["url"]:at]
            start = done["url"] + len(before.rstrip(SCHEME))
            done["url"] = last + 1
            if start < at and (m := USER_AND_HOST.match(text, last + 1)):
                done["url"] = m.end()
                spans["url"].append((start, m.end()))
        elif at >= done["account"] and not text[at - 1:at].isalpha():
            m = IBAN.match(text, last + 1)
            if not m or not is_iban(m[1]):
                m = IDENTIFIER.match(text, last + 1)
            if m and any(c in DIGITS for c in m[1]):
                done["account"] = m.end(1)
                spans["account"].append(m.span(1))
    return [(kind, start, end) for kind in KINDS for start, end in spans[kind]]


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with the kind in brackets in place of each span; spans that overlap are hidden together."""
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` plus ``pii_spans`` (kind, start, end) and ``masked_text``.

    Every row is looked at by itself, whole and whatever its id.  Spans are ordered by kind and start.
    A null text has no spans and stays null, an empty one stays empty; no rows give no rows.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            found = [find_spans(t) if t else [] for t in texts]
            flat = [s for own in found for s in own]
            ends = [0]
            for own in found:
                ends.append(ends[-1] + len(own))
            values = pa.StructArray.from_arrays([pa.array([s[i] for s in flat], span[i].type) for i in range(3)], fields=list(span))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                 pa.array([masked(t, own) if own else t for t, own in zip(texts, found, strict=True)], pa.string())],
                names=[*batch.schema.names, "pii_spans", "masked_text"])

    docs = docs.drop("pii_spans", "masked_text")
    result = docs.withColumns({"pii_spans": F.array().cast("array<struct<kind: string, start: int, end: int>>"),
                               "masked_text": F.lit(None).cast("string")})
    return docs.mapInArrow(look, result.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, a digest of their places, and all places."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> F.Column:
        return F.filter("pii_spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(places(of_kinds(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("pii_spans")).alias("spans"))
