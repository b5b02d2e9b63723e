"""Quality rules whose cutoffs hold a promised limit on wrongly rejected documents.

Each rule measures one symptom of junk as a share between 0 and 1 and rejects
documents at or above a cutoff. Cutoffs are learned for each stratum (such as
a language) from documents labelled good or bad: starting from the mildest, a
cutoff is accepted while the exact binomial upper bound on the share of good
documents it rejects stays within the limit, and the search stops at the first
failure. Testing in that fixed order needs no correction between cutoffs; the
error probability is divided over all rules and strata.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framebox.session import materialize

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
STEPS = 1000  # rule measures are compared in thousandths
RULES = ("symbol_share", "shout_share", "repeat_share")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more."""
    n = len(words)
    if n < 4:
        return 0
    number = defaultdict(count().__next__)
    ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 21:  # keep the triple's number within 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(triples, kind="stable")
    same = triples[order][1:] == triples[order][:-1]
    twice = np.zeros(n, bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        twice[starts + k] = True
    return int(twice.sum())


def measure(text: str) -> tuple:
    """The counts named in ``measures`` followed by the rules' shares for one text."""
    raw = text.encode()
    words = raw.split()
    chars = len(text) - (len(raw) - len(raw.translate(None, _SPACES)))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    seen, dup_lines = set(), 0
    for line in raw.split(b"\n"):
        if line in seen:
            dup_lines += 1
        elif line.strip():
            seen.add(line)
    repeats = repeated_words(words)
    letters = sum(map(str.isalpha, text)) if not text.isascii() else len(raw) - len(raw.translate(None, _LETTERS))
    capitals = sum(map(str.isupper, text)) if not text.isascii() else len(raw) - len(raw.translate(None, _CAPITALS))
    return (len(words), chars, symbols, dup_lines, repeats,
            symbols / max(1, chars), capitals / max(1, letters), repeats / max(1, len(words)))


_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))


def measures(docs: DataFrame, stratum: str) -> DataFrame:
    """Counts and rule measures of every row of ``docs`` (``doc_id, text`` and the column named ``stratum``).

    ``word_chars`` counts characters other than ASCII white space, ``n_symbols``
    those of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an
    earlier line, ``n_repeat_words`` words in repeated three-word windows.
    Shares of an empty text are 0.
    """
    kinds = ", ".join([*(f"{c} bigint" for c in _COUNTS), *(f"{r} double" for r in RULES)])

    @F.pandas_udf(kinds)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t or "") for t in texts], columns=[*_COUNTS, *RULES])

    return docs.select("doc_id", F.col(stratum).alias("stratum"), measured("text").alias("m")).select("doc_id", "stratum", "m.*")


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of probability p, summed from the largest term down; 1 from the mean on."""
    if k >= n * p:
        return 1.0  # at or above the mean the chance is never small, and only small values matter
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    total, ratio, i = 0.0, 1.0, k
    while i >= 0 and ratio > 1e-17 * total:
        total += ratio
        ratio *= i / (n - i + 1) * (1 - p) / p
        i -= 1
    return math.exp(log_term) * total


def cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """``stratum, rule, cutoff`` (in thousandths) for every stratum and rule with a safe cutoff.

    With probability ``1 - error`` over the labelled documents, the rules
    together reject at most ``max_false_rejection`` of the good documents of
    every stratum. ``labels`` has ``doc_id, quality`` (1 good, 0 bad). A
    stratum with too few good documents to prove anything gets no cutoff.
    """
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    steps = F.array(*[F.struct(F.lit(r).alias("rule"), F.least(F.floor(F.col(r) * STEPS), F.lit(STEPS)).cast("int").alias("step")) for r in RULES])
    seen = good.select("stratum", F.inline(steps)).groupBy("stratum", "rule", "step").agg(F.count("*").alias("n"))
    tests = len(RULES) * max(1, measured.select("stratum").distinct().count())

    # at most STEPS + 1 rows per stratum and rule from here on
    of_rule = Window.partitionBy("stratum", "rule")
    downward = of_rule.orderBy(F.desc("step"))
    tail = seen.withColumn("total", F.sum("n").over(of_rule)).withColumn("rejected", F.sum("n").over(downward))
    limit = max_false_rejection / len(RULES)

    @F.pandas_udf("boolean")
    def safe(rejected: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([chance_of_at_most(int(k), int(n), limit) <= error / tests for k, n in zip(rejected, total)], dtype=bool)

    # a cutoff just above a step rejects what lies in the steps over it; cutting above the top step rejects none
    above = tail.withColumn("over", F.coalesce(F.lag("rejected").over(downward), F.lit(0)))
    tested = above.withColumn("safe", safe("over", "total"))
    return tested.where("safe").groupBy("stratum", "rule").agg((F.min("step") + 1).alias("cutoff")).where(F.col("cutoff") <= STEPS)


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.05, error: float = 0.05,
          min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measure and judge every row of ``docs`` (``doc_id, text`` and the stratum column).

    Returns the counts of ``measures``, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` percent of them
    repeated), ``failed_rules`` (array of rule names) and ``kept``. A NULL
    stratum is a stratum of its own.
    """
    measured = materialize(measures(docs, stratum))
    chosen = cutoffs(measured, labels, max_false_rejection, error)
    # one row per stratum
    by_stratum = chosen.groupBy(F.col("stratum").alias("of")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = F.array_compact(F.array(*[
        F.when(F.floor(F.col(r) * STEPS) >= F.try_element_at("cutoffs", F.lit(r)), F.lit(r)) for r in RULES]))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.join(by_stratum, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        "doc_id", *_COUNTS, base.alias("base_failed"), failed.alias("failed_rules"),
        (~base & (F.size(failed) == 0)).alias("kept"))
