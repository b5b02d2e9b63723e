"""Aligns the tokens of two tokenizers over a corpus, and counts which tokens of one stand for which of the other.

Both tokenizers cut the same bytes. Two tokens are linked where their bytes
overlap, and a place where both end closes a group. How often a pair of tokens is
linked in the whole corpus says which of them correspond.

The pair counts do not fit in memory, so they are counted from sorted runs:

1. Each task tokenizes documents in blocks of a few megabytes. A block stores its
   distinct pairs as a run sorted by the second tokenizer's token, with one count
   each, and its documents' links as places in that run. Runs are zstd-compressed
   Parquet rows in the shared checkpoint folder.
2. Spark partitions the runs' entries by pair, merges them into corpus counts, and
   takes each token's highest count.
3. The counts return to the blocks, whose documents add them up.

A frequent pair is one entry per block however often it occurs, so no task ever
gathers its occurrences.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framebox.session import broadcast_if_bounded, work_dir

BLOCK_CHARS = 3_000_000
MAX_BROADCAST_PAIRS = 500_000
_SHIFT = 32  # a pair is the second token's id above the first one's
_BLOCK = ("block bigint, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
          "groups_sha256 array<string>, pairs array<bigint>, counts array<bigint>, links binary")
_RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def _byte_level() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies: themselves, or the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """One tokenizer: the bytes of every token, their lengths, and its ids as text before each separator."""

    def __init__(self, spellings: list[bytes], separators: str):
        self.spellings = spellings
        self.lengths = np.array([len(s) for s in spellings], np.int64)
        self.texts = np.array([b"%d%c" % (i, ord(c)) for c in separators for i in range(len(spellings))], dtype=object)


class Aligner:
    """A byte-level tokenizer (``tokenizers`` JSON file) beside a piece tokenizer (``sentencepiece`` model)."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._byte = Tokenizer.from_file(byte_path)
        self._byte.encode_special_tokens = True  # their strings in a text are ordinary text
        self._byte.no_truncation()
        self._byte.no_padding()
        self._piece = SentencePieceProcessor(model_file=piece_path)
        values = _byte_level()
        names = [self._byte.id_to_token(i) or "" for i in range(self._byte.get_vocab_size())]
        self.a = Side([bytes(values[c] for c in n) if all(c in values for c in n) else n.encode() for n in names], ",|")
        pieces = [self._piece.id_to_piece(i) for i in range(self._piece.get_piece_size())]
        self.b = Side([
            bytes([int(p[3:5], 16)]) if self._piece.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], ",;")

    def tokens(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of both tokenizers per text, none where either does not give back a space and the text."""
        byte = [e.ids for e in self._byte.encode_batch([" " + t for t in texts], add_special_tokens=False)]
        piece = self._piece.encode(texts, num_threads=1)
        out = []
        for text, a, b in zip(texts, byte, piece):
            whole = (" " + text).encode()
            exact = text and all(b"".join(map(side.spellings.__getitem__, ids)) == whole for side, ids in ((self.a, a), (self.b, b)))
            out.append((a, b) if exact else ([], []))
        return out

    def block(self, texts: list[str]) -> dict:
        """Groups and links of some documents: the columns of a block row but for the ids."""
        tokens = self.tokens(texts)
        a, b = (np.fromiter((i for pair in tokens for i in pair[side]), np.int64) for side in (0, 1))
        n_a, n_b = (np.array([len(pair[side]) for pair in tokens], np.int64) for side in (0, 1))
        end_a, end_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])

        # bytes between neighbouring token ends belong to one token of each side: one such stretch is one link
        ends = np.zeros((int(end_a[-1]) if len(a) else 0) + 1, np.uint8)
        ends[end_a] |= 1
        ends[end_b] |= 2
        ends = ends[np.flatnonzero(ends)]
        ends_a, ends_b, both = (ends & 1) > 0, ends > 1, ends == 3
        before = lambda marks: np.cumsum(marks) - marks
        in_a, in_b, group = before(ends_a), before(ends_b), before(both)
        pairs, links, counts = np.unique(b[in_b] << _SHIFT | a[in_a], return_inverse=True, return_counts=True)

        # ids as text, group by group: first those of the one side, then those of the other
        group_a, group_b = group[ends_a], group[ends_b]
        n_all = int(both.sum())
        upto_a, before_b = np.cumsum(np.bincount(group_a, minlength=n_all)), before(np.bincount(group_b, minlength=n_all))
        written = np.empty(len(a) + len(b), dtype=object)
        written[np.arange(len(a)) + before_b[group_a]] = self.a.texts[a + len(self.a.lengths) * both[ends_a]]
        written[np.arange(len(b)) + upto_a[group_b]] = self.b.texts[b + len(self.b.lengths) * both[ends_b]]
        stops = np.cumsum(n_a + n_b).tolist()
        digests = [
            hashlib.sha256(b"".join(written[start:stop].tolist())[:-1]).hexdigest() if stop > start else ""
            for start, stop in zip([0, *stops], stops)]

        last = np.cumsum(n_a)  # number of tokens up to each document's end, and with it the number of links and groups
        link_stops = np.concatenate([[0], np.flatnonzero(ends_a) + 1])[last]
        group_stops = np.concatenate([[0], np.cumsum(both)])[link_stops]
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(group_stops, prepend=0), "n_links": np.diff(link_stops, prepend=0),
            "groups_sha256": digests, "pairs": pairs, "counts": counts,
            "links": links.astype(_place_type(len(pairs))).tobytes(),
        }


def _place_type(n_pairs: int) -> np.dtype:
    return np.min_scalar_type(max(n_pairs - 1, 0))


@lru_cache(1)
def load(byte_path: str, piece_path: str) -> Aligner:
    """Both tokenizers, read once per worker process."""
    return Aligner(byte_path, piece_path)


def _cuts(texts: list[str], most: int) -> Iterator[slice]:
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text) > most:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def _blocks(docs: DataFrame, byte_path: str, piece_path: str, block_chars: int) -> DataFrame:
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = load(byte_path, piece_path)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for cut in _cuts(texts, block_chars):
                row = {"block": int(batch["row"].iloc[cut.start]), "doc_ids": ids[cut]} | aligner.block(texts[cut])
                yield pd.DataFrame([row])

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInPandas(align, _BLOCK)


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, total, best``: how often each pair is linked in the corpus, and whether its second token has no more frequent pair."""
    entries = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("e"))
    totals = entries.groupBy(F.col("e.pairs").alias("pair")).agg(F.sum("e.counts").alias("total"))
    totals = totals.withColumn("token", F.shiftright("pair", _SHIFT))
    highest = totals.groupBy("token").agg(F.max("total").alias("highest"))
    return totals.join(highest, "token").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))


def align(docs: DataFrame, byte_path: str, piece_path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Token alignment of every row of ``docs`` (``doc_id`` an integer, ``text``).

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of the byte-level and of
    the piece tokenizer; ``n_groups``, ``n_links``; ``n_best``, the links whose
    pair is the most frequent one of its piece token, ties included;
    ``count_sum``, the corpus counts of all links' pairs; ``groups_sha256``, a
    digest of the groups written as ``a1,a2|b1;a3|b2``.

    NULL and empty texts, and texts that a tokenizer does not give back exactly,
    have no tokens: their numbers are 0 and the digest is empty. Every repeated
    row counts. Other columns are ignored. All workers must be able to open both
    files.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "alignment")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = keep(_blocks(docs, byte_path, piece_path, block_chars), "runs")
    counts = keep(_pair_counts(blocks), "counts")
    entries = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    returned = entries.join(broadcast_if_bounded(counts, MAX_BROADCAST_PAIRS), "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("c"))
    returned = returned.select("block", F.col("c.total").alias("totals"), F.col("c.best").alias("best"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                totals = np.array([] if row.totals is None else row.totals, np.int64)
                best = np.array([] if row.best is None else row.best, np.int64)
                links = np.frombuffer(row.links, _place_type(len(totals)))
                stops = np.cumsum(row.n_links)
                sums = [np.diff(np.concatenate([[0], np.cumsum(v[links])])[stops], prepend=0) for v in (best, totals)]
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row.doc_ids), "Int64"), "n_a": row.n_a, "n_b": row.n_b, "n_groups": row.n_groups,
                    "n_links": row.n_links, "n_best": sums[0], "count_sum": sums[1], "groups_sha256": row.groups_sha256})

    return blocks.drop("pairs", "counts").join(returned, "block", "left").mapInPandas(add_up, _RESULT)
