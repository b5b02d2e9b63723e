"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, score string, kind string, row_no int"

# made up for the tests: plain, repeated, empty, NULL and long texts, repeated rows, NULL keys,
# and further columns whose names operators use themselves
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank at dawn today.", "en", "a", "x", "k", 1),
    (2, "the QUICK brown fox jumps over the lazy dog near the old river bank at dawn today.", "en", "a", "x", "k", 1),
    (3, "", "en", "b", None, None, 1),
    (4, None, None, None, None, None, None),
    (4, None, None, None, None, None, None),
    (5, " \t\n ", "en", "b", "x", "k", 1),
    (6, "word " * 30_000, "fr", "c", "x", "k", 1),
    (7, "Grüße aus Köln, 字 字 字 und 🙂 immer wieder die gleichen Worte.", "de", None, "x", "k", 1),
    (7, "Grüße aus Köln, 字 字 字 und 🙂 immer wieder die gleichen Worte.", "de", None, "x", "k", 1),
    (None, "A text whose row has lost its id but not its words.", "en", "a", "x", "k", 1),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
