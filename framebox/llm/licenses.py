"""Licence notices and licence expressions in documents.

One Aho-Corasick automaton finds all notice phrases, as whole words whatever
stands between them, and a second one finds identifier tags. The expression
after a tag, such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND
CC-BY-4.0``, goes through a shunting-yard parser, which also decides whether
the text may be used under a policy of allowed licences.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# notice phrases and the label each one means
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# texts that announce a licence expression on the same line
TAGS = ("spdx-license-identifier:", "license-expression:")
# licences known in all their versions; other identifiers, such as cc-by-nc-4.0, keep their own name
FAMILIES = ("gpl", "apache", "cc-by", "mit")
ALLOWED = frozenset({"apache", "cc-by", "mit"})

_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_VERSIONED = re.compile(rf"({'|'.join(FAMILIES)})(-?v?[0-9]+(\.[0-9]+)*)?(-only|-or-later|\+)?")
_RANK = {"or": 1, "and": 2, "with": 3}
# A-Z lower-cased; ASCII characters other than letters and digits separate words
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def postfix(text: str, start: int = 0, end: int | None = None) -> list[str] | None:
    """The lower-case licence expression at ``start`` in postfix order, or None if it is malformed. Text after a complete expression is ignored."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for match in _TOKEN.finditer(text, start, len(text) if end is None else end):
        token = match[0]
        if operand_next:
            if token in _RANK or token == ")":
                return None
            if token == "(":
                waiting.append(token)
            else:
                out.append(token)
                operand_next = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            break  # prose after the expression
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def family(identifier: str) -> str:
    """The label of a licence identifier: its name without the version if the licence is known, else all of it."""
    identifier = identifier.rstrip(".:-")
    known = _VERSIONED.fullmatch(identifier)
    return known[1] if known else identifier


def evaluate(steps: list[str], allowed: frozenset[str] = ALLOWED) -> tuple[set[str], bool]:
    """The labels that an expression in postfix order names, and whether ``allowed`` licences satisfy it.

    ``or`` needs one side, ``and`` both; ``with`` adds an exception, which only
    widens what its licence permits.
    """
    stack: list[tuple[set[str], bool]] = []
    for step in steps:
        if step not in _RANK:
            label = family(step)
            stack.append(({label}, label in allowed))
            continue
        right, left = stack.pop(), stack.pop()
        if step == "with":
            stack.append(left)
        else:
            stack.append((left[0] | right[0], left[1] and right[1] if step == "and" else left[1] or right[1]))
    return stack[0]


@lru_cache(1)
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in PHRASES.items():
        phrases.add_word(f" {phrase} ", (len(phrase) + 1, label))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def scan(text: str) -> tuple:
    """``n_words, n_phrases, first_word, last_word, phrase_labels, labels, allowed, score`` of one text."""
    phrases, tags = _automata()
    words = text.encode().translate(_WORD_BYTES).split()
    # one character per byte keeps offsets cheap; phrases are ASCII
    spaced = " " + b" ".join(words).decode("latin-1") + " "
    found = [(end - length, label) for end, (length, label) in phrases.iter(spaced)]
    starts = sorted(at for at, _ in found)
    first = spaced.count(" ", 0, starts[0]) if starts else None
    last = first + spaced.count(" ", starts[0], starts[-1]) if starts else None
    base = {label for _, label in found}

    named, permitted = set(), []
    lower = text.lower() + "\n" if ":" in text else ""
    line_end = -1
    for end, _ in tags.iter(lower):
        if end > line_end:
            line_end = lower.find("\n", end)
        if steps := postfix(lower, end + 1, line_end):
            labels, ok = evaluate(steps)
            named |= labels
            permitted.append(ok)
    allowed = all(permitted) and base <= ALLOWED if permitted or base else None
    # a tag states the licence; each phrase alone leaves half of the remaining doubt
    score = 1.0 if permitted else 1 - 0.5 ** min(len(found), 50)
    return (len(words), len(found), first, last, ",".join(sorted(base)), ",".join(sorted(base | named)), allowed, score)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_words, n_phrases`` (places of all notice phrases),
    ``first_word, last_word`` (numbers of the words where the first and the last
    of them start, from 0; NULL without any), ``phrase_labels`` and ``labels``
    (comma-joined; the latter with those of licence expressions), ``allowed``
    (whether all that was found permits use; NULL if nothing was) and
    ``score``, the confidence that the text states a licence. NULL and empty
    texts have no words and no licences.
    """

    @F.pandas_udf("n_words bigint, n_phrases bigint, first_word bigint, last_word bigint, "
                  "phrase_labels string, labels string, allowed boolean, score double")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        names = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "allowed", "score"]
        out = pd.DataFrame([scan(t or "") for t in texts], columns=names)
        return out.astype({"first_word": "Int64", "last_word": "Int64", "allowed": "boolean"})

    return docs.select("doc_id", scanned("text").alias("s")).select("doc_id", "s.*")
