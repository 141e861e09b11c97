"""Documents made up for the operator tests, and a path for Python workers."""

from __future__ import annotations

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

ODD_TEXTS = [None, "", "  \n\t ", "one", "Ünï cödé – 漢字 ok", "a b c d", "x" * 300, "same words " * 40]
SCHEMA = "doc_id long, text string, source string, size long, shard string, start string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Random words with exact copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(800)]
    found = [" ".join(rng.choices(words, k=rng.choice([6, 40, 90, 400]))) for _ in range(60)]
    for text in found[:12]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "Changed"
        found += [text, " ".join(parts), text[20:] + " " + found[-1][:70]]
    found += ODD_TEXTS + ODD_TEXTS[2:5]
    rng.shuffle(found)
    return dict(enumerate(found))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with extra columns whose names operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
