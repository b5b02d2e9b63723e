"""Token alignment against a search over all pairs of tokens of small texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from framebox.llm import token_alignment

PATHS = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# made up for the tests: several scripts, white space at the ends, special tokens as text, and a character
# that the piece tokenizer reads as a space
TEXTS = [
    "The international responsibilities of tokenizers.", "the the the", " leading and trailing  ", "Grüße aus Köln, 字 字 🙂\n\tnaïve",
    "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b", "", None, "x" * 500, "\x00\x01", "don't  stop\r\n", "ﬁ ½ é",
]


def _plain(rows):
    """Results computed from byte ranges by comparing all tokens of a text."""
    aligner = token_alignment.load(*PATHS)
    linked, counts = [], Counter()
    for _, text in rows:
        (a, b), = aligner.tokens([text or ""])
        ranges = []
        for side, ids in ((aligner.a, a), (aligner.b, b)):
            at, found = 0, []
            for i in ids:
                found.append((at, at := at + len(side.spellings[i]), i))
            ranges.append(found)
        links = [(i, j) for s, e, i in ranges[0] for t, f, j in ranges[1] if max(s, t) < min(e, f)]
        cuts = sorted({e for _, e, _ in ranges[0]} & {e for _, e, _ in ranges[1]})
        groups = [
            "|".join(",".join(str(i) for _, e, i in side if start < e <= stop) for side in ranges)
            for start, stop in zip([0, *cuts], cuts)]
        linked.append((len(a), len(b), groups, links))
        counts.update(links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return sorted((
        (doc_id, n_a, n_b, len(groups), len(links), sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, linked)), key=repr)


@pytest.mark.parametrize("block_chars", [1, 60, 10**6])
def test_links_and_groups_match_a_plain_search(spark, block_chars):
    rows = [(i if i % 7 else None, t) for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = token_alignment.align(docs, *PATHS, block_chars=block_chars)
    assert sorted(map(tuple, found.collect()), key=repr) == _plain(rows)


def test_special_tokens_are_plain_text_and_inexact_texts_have_no_tokens():
    aligner = token_alignment.load(*PATHS)
    tokens = aligner.tokens(["<|endoftext|>", "a▁b", ""])
    assert len(tokens[0][0]) > 1 and tokens[1:] == [([], []), ([], [])]


def test_odd_rows(spark, odd_docs, no_docs):
    rows = token_alignment.align(odd_docs, *PATHS).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in rows) == sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in odd_docs.collect())
    assert {(r["n_a"], r["count_sum"], r["groups_sha256"]) for r in rows if r["doc_id"] in (3, 4)} == {(0, 0, "")}
    assert all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] for r in rows)
    assert token_alignment.align(no_docs, *PATHS).isEmpty()
