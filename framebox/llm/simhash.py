"""Near-duplicate documents by SimHash fingerprints of word shingles.

Each text gets a 64-bit fingerprint. Fingerprints that differ in few bits are
found with the pigeonring principle: cut the bits into ``max_bits + 1`` equal
segments on a ring. If two fingerprints differ in at most ``max_bits`` places,
some segment starts a chain in which the first ``n`` segments together differ
in at most ``n * max_bits / segments`` places, for every ``n``. A chain
therefore starts with an identical segment followed by one that differs in at
most one bit. Both conditions form the join key; the longer chains are tested
on the joined rows before the full distance.

Exact copies share a fingerprint and are collapsed first, so a group of copies
costs one fingerprint however large it is.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framebox.llm.rows import file_place
from framebox.operators.components import component_roots
from framebox.session import materialize

SEED = 42
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    shorter than a shingle is one shingle. A bit is set if more than half of
    all shingles (repeats included) have it in their XXH64 value.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):
        size = min(_BLOCK, n - start)
        parts = [words[start + k : start + k + size] for k in range(min(shingle_words, len(words)))]
        hashes = np.fromiter(map(digest, map(b" ".join, zip(*parts))), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every row of ``docs`` (``doc_id, text``)."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``u < v`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` holds distinct values in column ``fingerprint``. ``max_bits + 1``
    must divide 64. A pair may come out more than once.
    """
    segments = max_bits + 1
    if max_bits < 1 or 64 % segments:
        raise ValueError("max_bits + 1 must divide 64")
    width = 64 // segments
    value = F.col("fingerprint")
    # the ring turned so that each segment in turn comes first
    turns = [value] + [
        F.shiftleft(value, width * k).bitwiseOR(F.shiftrightunsigned(value, 64 - width * k)) for k in range(1, segments)
    ]
    ring = prints.select("fingerprint", F.posexplode(F.array(*turns)).alias("turn", "bits"))
    head = F.shiftrightunsigned("bits", 64 - 2 * width)
    flips = F.array(*[F.lit(m).cast("bigint") for m in [0, *(1 << b for b in range(width))]])
    index = ring.select("turn", head.alias("head"), F.col("fingerprint").alias("u"), F.col("bits").alias("bits_u"))
    probe = ring.select("turn", F.explode(F.transform(flips, lambda m: head.bitwiseXOR(m))).alias("head"),
                        F.col("fingerprint").alias("v"), F.col("bits").alias("bits_v"))
    differ = F.col("bits_u").bitwiseXOR(F.col("bits_v"))
    close = (F.col("u") < F.col("v")) & (F.bit_count(differ) <= max_bits)
    for chain in range(3, segments):
        close &= F.bit_count(F.shiftrightunsigned(differ, 64 - chain * width)) <= chain * max_bits // segments
    same = [index["turn"] == probe["turn"], index["head"] == probe["head"]]
    # each fingerprint became dozens of rows, which Spark's size estimates leave out: without the hint it may broadcast them
    return index.hint("merge").join(probe, [*same, close]).select("u", "v")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through others, by ``max_bits`` bits or fewer.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    of the group. Texts without words share fingerprint zero and form one
    group. Rows without doc_id are grouped but never name a group.

    Tables of fingerprints and groups grow with the documents, so none is
    broadcast.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(close_fingerprints(first.select("fingerprint"), max_bits))
    linked = first.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each near-duplicate group, the first by doc_id, with all its columns.

    ``docs`` is read from files (``spark.read``), and its rows are told apart by
    their place in these. Rows without doc_id come last, and rows with the same
    doc_id in the order of the files.
    """
    rows = docs.select(F.struct("*").alias("doc"), file_place().alias("place"))
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "place")
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), "doc.text"), shingle_words, max_bits)
    heads = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id.place")
    return rows.join(heads.hint("merge"), "place", "left_semi").select("doc.*")
