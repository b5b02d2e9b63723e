"""Periodic runs against a search that compares every word with the one a period earlier."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framebox.llm import periodic_runs


def _plain_lyndon(words):
    out = []
    for i in range(len(words)):
        j = i + 1
        while j < len(words) and words[j:] > words[i:]:
            j += 1
        out.append(j - i)
    return out


def _plain_runs(words, min_words, min_periods):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(min_words, min_periods * p):
                found.setdefault((i, j + p - i), p)  # periods come in rising order
            i = j + 1
    return sorted(((start, length, p) for (start, length), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_lyndon_lengths_and_runs_of_few_words(words):
    assert periodic_runs.lyndon_lengths(words) == _plain_lyndon(words)
    assert periodic_runs.runs_of(np.array(words, int), 3, 3) == _plain_runs(words, 3, 3)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 30), min_size=1, max_size=12), st.integers(1, 90)), min_size=1, max_size=5))
def test_runs_of_whole_texts(parts):
    words = [w for unit, n in parts for w in (unit * n)[:n]]
    runs, kept = periodic_runs.find(" \n".join(map(str, words)))
    assert runs == _plain_runs(words, 24, 3)
    dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
    assert kept == " ".join(str(w) for i, w in enumerate(words) if i not in dropped)


def test_odd_rows(spark, odd_docs, no_docs):
    rows = periodic_runs.summarize(periodic_runs.collapse_runs(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[6]["n_runs"], by_id[6]["start"], by_id[6]["length"], by_id[6]["period"], by_id[6]["exponent_milli"]) == (1, 0, 30_000, 1, 30_000_000)
    assert all(r["n_runs"] == 0 and r["start"] is None for r in rows if r["doc_id"] != 6)
    assert by_id[3]["collapsed_sha256"] == by_id[4]["collapsed_sha256"] == by_id[5]["collapsed_sha256"]
    assert periodic_runs.collapse_runs(no_docs).isEmpty()


def test_longest_repetition_wins_and_ties_go_to_the_first(spark):
    # made up for the test: eight periods of three words, the same again, and fewer periods of five words
    text = " ".join(["a b c"] * 8 + ["x"] + ["d e f"] * 8 + ["y"] + ["g h i j k"] * 6)
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    row = periodic_runs.summarize(periodic_runs.collapse_runs(docs)).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 0, 24, 3, 8000)


def test_shorter_runs_are_refused(no_docs):
    with pytest.raises(ValueError, match="at least 24 words"):
        periodic_runs.collapse_runs(no_docs, min_words=10)
