"""Finds passages that repeat with a fixed period, word by word, and keeps one period of each.

A run is a stretch of words equal to themselves shifted by ``period`` words. The
runs theorem (Bannai et al., "The Runs Theorem", 2017) says where to look: under
an order of the words or its reverse, every run begins anew at a longest Lyndon
word. Those words come from the first phase of Baier's suffix sorter ("Linear-time
Suffix Sorting", 2016), which groups suffixes by exactly that prefix. Each root is
then extended to both sides as far as the words agree.

Long runs repeat all their short passages. So only stretches whose eight-word
passages all occur twice in the document are grouped, and most documents have none.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
_PASSAGE = 8
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(words: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each position.

    Suffixes start out grouped by their first word. From the highest group
    down, the nearest earlier suffix of a lower group takes in each member
    that follows it: its prefix grows by the member's, and it moves to a group
    just above its old one.
    """
    size = len(words)
    ranked = sorted(set(words))
    members: dict[int, list[int]] = defaultdict(list)
    number = {w: g for g, w in enumerate(ranked)}
    group = [number[w] for w in words]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(ranked)
    below = list(range(-1, len(ranked) - 1))
    above = [*range(1, len(ranked)), -1]
    earlier = list(range(size + 1))  # shifted by one; leads to the nearest earlier suffix not yet done
    out = [0] * size

    current = len(ranked) - 1
    while current >= 0:
        present = [i for i in members.pop(current, ()) if group[i] == current]
        grown = length[current]
        for i in present:
            out[i] = grown
            earlier[i + 1] = i
        followers: Counter[int] = Counter()
        for i in present:
            root = i
            while earlier[root] != root:
                earlier[root] = root = earlier[earlier[root]]
            if root:
                followers[root - 1] += 1
        moves = defaultdict(list)
        for i, times in followers.items():
            moves[times, group[i]].append(i)
        for times, old in sorted(moves, reverse=True):
            new, upper = len(length), above[old]
            length.append(length[old] + times * grown)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            members[new] = moves[times, old]
            for i in members[new]:
                group[i] = new
        current = below[current]
    return out


def _agreeing(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and from ``b`` on agree, going forward (step 1) or backward (-1); ``a < b``."""
    room = len(words) - b if step > 0 else a + 1
    done, block = 0, 16
    while done < room:
        n = min(block, room - done)
        if step > 0:
            differs = words[a + done : a + done + n] != words[b + done : b + done + n]
        else:
            differs = (words[a - done - n + 1 : a - done + 1] != words[b - done - n + 1 : b - done + 1])[::-1]
        if differs.any():
            return done + int(differs.argmax())
        done, block = done + n, block * 4
    return done


def runs_of(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all maximal runs with at least ``min_periods`` (3 or more) periods and ``min_words`` words."""
    found = set()
    for ordered in (words, -words):
        values = ordered.tolist()
        size, seen = len(values), {}
        for i, p in enumerate(lyndon_lengths(values)):
            # in a run of several periods some root is followed by its copy
            if i + 2 * p > size or values[i + p] != values[i] or i + 2 * p <= seen.get(p, 0) or values[i : i + p] != values[i + p : i + 2 * p]:
                continue
            start = i - _agreeing(words, i - 1, i + p - 1, -1)
            end = i + 2 * p + _agreeing(words, i + p, i + 2 * p, 1)
            seen[p] = end
            if end - start >= max(min_words, min_periods * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _suspects(ids: np.ndarray) -> list[tuple[int, int]]:
    """Stretches in which every eight-word passage occurs twice in the document; unequal passages may pass for equal."""
    passages, width = (ids + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < _PASSAGE:
        passages = (passages[:-width] ^ (passages[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + passages[width:]
        width *= 2
    order = np.sort(passages)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return []
    marked = np.concatenate([[0], np.isin(passages, twice), [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(marked))
    return [(a, b + _PASSAGE - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def find(text: str, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words without those that follow the first period of some run."""
    words = text.encode().split()  # bytes split at ASCII white space only
    runs: list[tuple[int, int, int]] = []
    if len(words) >= min_words:
        ids = pd.factorize(np.array(words, dtype=object))[0]
        for a, b in _suspects(ids):
            if b - a >= min_words:
                runs += [(a + start, length, p) for start, length, p in runs_of(ids[a:b], min_words, min_periods)]
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, p in runs:
            kept[start + p : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id, n_words, runs, kept`` for every row of ``docs`` (``doc_id, text``).

    Words are what stands between ASCII white space. ``runs`` lists all maximal
    runs of at least ``min_words`` words (24 or more) and ``min_periods`` periods
    (3 or more) as ``start, length, period`` in words, by start and period.
    ``kept`` holds the other words and the first period of every run, joined by
    single spaces. A NULL or empty text has no runs and an empty ``kept``.
    Repeated rows are each judged on their own, and other columns are ignored.
    """
    if min_words < MIN_WORDS or min_periods < MIN_PERIODS:
        raise ValueError(f"runs need at least {MIN_WORDS} words and {MIN_PERIODS} periods")

    @F.pandas_udf(f"runs {_RUNS}, kept string")
    def collapsed(texts: pd.Series) -> pd.DataFrame:
        found = [find(t or "", min_words, min_periods) for t in texts]
        return pd.DataFrame({
            "runs": [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in found],
            "kept": [kept for _, kept in found],
        })

    return docs.select("doc_id", collapsed("text").alias("c")).select("doc_id", "c.*")


def summarize(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods (ties: smallest start, then period), and digests of runs and kept words."""
    runs = F.col("runs")

    def better(a, b):
        # exact comparison of length / period
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(a.isNull() | (right > left), b).otherwise(a)

    best = F.aggregate(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size(runs).cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2(F.col("kept"), 256).alias("collapsed_sha256"),
    )
