"""Finds passwords, keys and tokens in texts, by their known forms and by how random they look.

Known forms are assignments to telling names, access keys and long hexadecimal
numbers. Beyond these, any unbroken stretch of at least 16 letters, digits and
``+/_-`` may be a secret. Its encoding is the smallest alphabet that holds its
characters, and three tests ask whether it is random in that alphabet:

- chi-squared: are the characters equally frequent?
- runs: do the upper and lower half of the alphabet alternate as often as by chance?
- serial correlation: are neighbours independent?

Short words can pass, too. So the chi-squared value is also compared with what
ordinary text of the same length and alphabet would give, using the character
frequencies of the whole corpus. That gives a p-value which falls with the
length of a random string, and the Benjamini-Hochberg rule over all stretches
sets the cutoff, so that few of those reported are ordinary text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framebox.session import stored

# named forms: pattern, the group whose length counts, and that length
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
RANDOM = "random"
MIN_LENGTH = 16
_STRETCH = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}")

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
# from small to large; numbers are left out, since an ordinary long number looks as random as a secret one
ALPHABETS = [
    _DIGITS + "abcdef", _DIGITS + "ABCDEF", _LOWER, _UPPER, _UPPER + "234567", _DIGITS + _LOWER, _DIGITS + _UPPER,
    _UPPER + _LOWER, _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_",
]
_CHARACTERS = _UPPER + _LOWER + _DIGITS + "+/-_"
MAX_DEVIATION = 3.3  # of the runs and serial tests, in standard deviations: one random string in a thousand fails

_SPAN = "struct<start: bigint, end: bigint, kind: string>"
_TESTED = "struct<start: bigint, end: bigint, alphabet: int, chi_squared: double>"


@lru_cache(None)
def _sets() -> list[tuple[frozenset[str], dict[str, int]]]:
    return [(frozenset(a), {c: i for i, c in enumerate(a)}) for a in ALPHABETS]


def battery(text: str) -> tuple[int, float, float, float] | None:
    """The alphabet of a stretch with its chi-squared value and the deviations of the runs and serial tests; None without an alphabet."""
    used = set(text)
    if used <= set(_DIGITS):
        return None
    number = next((i for i, (characters, _) in enumerate(_sets()) if used <= characters), None)
    if number is None:
        return None
    places = _sets()[number][1]
    size, n = len(places), len(text)
    values = np.array([places[c] for c in text], float)
    chi_squared = float((np.bincount(values.astype(int), minlength=size) ** 2).sum() * size / n - n)

    high = values >= size / 2
    n_high = int(high.sum())
    n_low = n - n_high
    expected = 1 + 2 * n_high * n_low / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + int((high[1:] != high[:-1]).sum())
    runs_deviation = (runs - expected) / math.sqrt(variance) if variance > 0 else math.inf

    centred = values - values.mean()
    spread = float((centred**2).sum())
    serial = (float((centred[1:] * centred[:-1]).sum()) / spread + 1 / n) * math.sqrt(n) if spread else math.inf
    return number, chi_squared, runs_deviation, serial


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every named form, by start and then in the order of ``FORMS``."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def random_stretches(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, int, float]]:
    """``(start, end, alphabet, chi_squared)`` of stretches outside ``known`` that pass the runs and serial tests."""
    out = []
    for m in _STRETCH.finditer(text):
        if not any(a < m.end() and m.start() < b for a, b, _ in known):
            tested = battery(m.group())
            if tested and abs(tested[2]) <= MAX_DEVIATION and abs(tested[3]) <= MAX_DEVIATION:
                out.append((m.start(), m.end(), tested[0], tested[1]))
    return out


def _frequencies(texts: list[str]) -> list[int]:
    counts = np.bincount(np.frombuffer("".join(texts).encode(), np.uint8), minlength=256)
    return counts[list(_CHARACTERS.encode())].tolist()


def _scan(docs: DataFrame) -> DataFrame:
    """``doc_id, known, tested`` and, on the first row of every batch, the batch's character counts as ``characters``."""

    @F.pandas_udf(f"known array<{_SPAN}>, tested array<{_TESTED}>, characters array<bigint>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            known = [known_forms(t) for t in texts]
            tested = [random_stretches(t, k) for t, k in zip(texts, known)]
            yield pd.DataFrame({
                "known": [[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in known],
                "tested": [[dict(zip(("start", "end", "alphabet", "chi_squared"), s)) for s in spans] for spans in tested],
                "characters": [_frequencies(texts), *[None] * (len(texts) - 1)] if texts else [],
            })

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def _excess(characters: list[int]) -> list[float]:
    """Per alphabet, by how much each character of ordinary text raises the chi-squared value."""
    counts = dict(zip(_CHARACTERS, characters))
    out = []
    for alphabet in ALPHABETS:
        total = sum(counts[c] for c in alphabet)
        out.append(len(alphabet) * sum((counts[c] / total) ** 2 for c in alphabet) - 1 if total else 0.0)
    return out


def _deviation(s: Column, excess: list[float]) -> Column:
    """How far a chi-squared value lies below that of ordinary text of the same length, as a (negative) normal deviate."""
    freedom = F.array(*[F.lit(len(a) - 1.0) for a in ALPHABETS])[s["alphabet"]]
    ordinary = F.array(*map(F.lit, excess))[s["alphabet"]] * (s["end"] - s["start"])
    return (s["chi_squared"] - freedom - ordinary) / F.sqrt(2 * (freedom + 2 * ordinary))


def cutoff(steps: list[tuple[int, int]], false_share: float) -> int | None:
    """The Benjamini-Hochberg cutoff from ``(step, count)`` of deviations in tenths; None if nothing stands out."""
    total, below, best = sum(n for _, n in steps), 0, None
    for step, n in sorted(steps):
        below += n
        # every deviation of a step counts as its upper end
        if total * math.erfc(-(step + 1) / 10 / math.sqrt(2)) / 2 <= false_share * below:
            best = step
    return best


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` is an array of ``start, end, kind``, in characters and by start.
    Kinds are those of ``FORMS`` and ``random`` for other random stretches, of
    which about ``false_share`` may be ordinary text. NULL and empty texts hold
    none, repeated rows are judged alike, and other columns are ignored. Texts
    are read once; only places and test values are kept from that.
    """
    scanned = stored(_scan(docs), "secrets")
    sums = [F.coalesce(F.sum(F.col("characters")[i]), F.lit(0)) for i in range(len(_CHARACTERS))]
    excess = _excess(list(scanned.where("characters IS NOT NULL").agg(F.array(*sums)).first()[0]))
    tested = scanned.where(F.size("tested") > 0).select(F.explode("tested").alias("s"))
    step = lambda s: F.floor(10 * F.greatest(F.lit(-40.0), F.least(F.lit(40.0), _deviation(s, excess)))).cast("int")
    # at most 801 steps
    best = cutoff([tuple(r) for r in tested.groupBy(step(F.col("s"))).count().collect()], false_share)
    chosen = F.filter("tested", lambda s: step(s) <= F.lit(best).cast("int"))
    spans = F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(RANDOM).alias("kind")))
    return scanned.select("doc_id", F.concat("known", spans).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarize(found: DataFrame) -> DataFrame:
    """Per document the number of spans of every known form, a digest of these, and all spans as text, by start."""
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"] != RANDOM)
    order = F.create_map(*[F.lit(v) for i, k in enumerate([*FORMS, RANDOM]) for v in (k, i)])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(by_start).alias("spans"))
