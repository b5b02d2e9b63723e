"""Remove passages that an earlier document already holds, keeping the first occurrence.

A byte goes if some stretch of ``length`` bytes around it also starts in a
document with a smaller doc_id. That is the longest-previous-factor test: put
all suffixes in an order that brings equal beginnings together, and look for an
earlier document at the previous and next smaller entries. Only beginnings of
``length`` bytes matter here, so the order goes by their fingerprints.

Sorting every suffix of a corpus would take many times its size. Suffixes are
therefore sorted in runs. The smallest hash among the short grams of a suffix's
beginning picks its run: neighbouring suffixes mostly share that hash, and
equal texts are cut into equal runs. A run found whole in an earlier document
settles all its suffixes at once. Only runs that share their smallest gram but
differ elsewhere are taken apart into single suffixes.

Every task first settles what repeats among its own documents, so each run of a
large group of copies leaves a task once. The work is then dealt out by hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framebox.session import work_dir

_GRAM = 20
_PIECE = 1 << 16  # suffixes hashed together
_FLUSH = 1 << 20  # runs a task settles before it passes them on
_DOCS_PER_SHARD = 256
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_U32 = np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SLACK = 1 << 12  # room for the bytes after a piece's last suffix
_UP = _powers(_BASE, _PIECE + _SLACK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _PIECE + _SLACK)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U32)) * _MIX
    return h ^ (h >> _U32)


class _Piece:
    """Fingerprints of stretches of up to ``_PIECE`` suffixes of one text."""

    def __init__(self, raw: np.ndarray):
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_VALUES[raw] * _UP[: len(raw)], out=self._sums[1:])

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * _DOWN[: len(self._sums)][start])


def _pieces(text: str, length: int) -> Iterator[tuple[int, int, _Piece]]:
    """``start, number of suffixes, fingerprints`` of each piece of a text."""
    raw = np.frombuffer(text.encode(), np.uint8)
    for start in range(0, len(raw) - length + 1, _PIECE):
        part = raw[start : start + _PIECE + length - 1]
        yield start, len(part) - length + 1, _Piece(part)


def runs(text: str, length: int) -> np.ndarray:
    """Runs of suffixes of one text: rows of gram hash, fingerprint, first suffix and last suffix."""
    out = []
    for start, n, piece in _pieces(text, length):
        grams = n + length - _GRAM
        low = piece.hashes(slice(0, grams), slice(_GRAM, _GRAM + grams))
        have, want = 1, length - _GRAM + 1
        while have < want:  # the smallest of ever more neighbours
            step = min(have, want - have)
            low = np.minimum(low[:-step], low[step:])
            have += step
        first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        last = np.concatenate([first[1:], [n]]) - 1
        out.append(np.stack([low[first], piece.hashes(first, last + length), (first + start).astype(np.uint64), (last + start).astype(np.uint64)]))
    return np.concatenate(out, axis=1) if out else np.zeros((4, 0), np.uint64)


def _ranges():
    """All ``first, last`` rows of a group as an array of numbers, an eighth the size of an array of structs."""
    return F.collect_list(F.shiftleft(F.col("first").cast("bigint"), 32).bitwiseOR(F.col("last").cast("bigint")))


def _marked(size: int, ranges: np.ndarray, more: int) -> np.ndarray:
    """Which of ``size`` places lie in a range, each one longer by ``more``."""
    ranges = np.asarray(ranges, np.int64)
    first, end = ranges >> 32, (ranges & 0xFFFFFFFF) + 1 + more
    inside = end <= size
    marks = np.bincount(first[inside], minlength=size + 1) - np.bincount(end[inside], minlength=size + 1)
    return np.cumsum(marks[:-1]) > 0


def suffixes(text: str, wanted: np.ndarray, length: int) -> np.ndarray:
    """Single suffixes of each wanted range, as runs of one."""
    inside = _marked(len(text.encode()), wanted, 0)
    out = []
    for start, n, piece in _pieces(text, length):
        at = np.flatnonzero(inside[start : start + n])
        h = piece.hashes(at, at + length)
        out.append(np.stack([h, _mixed(h + _MIX), (at + start).astype(np.uint64), (at + start).astype(np.uint64)]))
    return np.concatenate(out, axis=1) if out else np.zeros((4, 0), np.uint64)


_ROWS = "shard bigint, settled boolean, grams binary, prints binary, docs binary, firsts binary, spans binary"
_NAMES = [c.split(" ")[0] for c in _ROWS.split(", ")]


def _earlier(gram: np.ndarray, print_: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bring equal runs together and find the earliest document of each.

    Returns the order, whether each run in it has an earlier document, and
    whether its gram also occurs in a different run and another document.
    """
    order = np.lexsort((print_, gram))
    g, p, d = gram[order], print_[order], doc[order]
    new_gram = np.concatenate([[True], g[1:] != g[:-1]])
    new_run = new_gram | np.concatenate([[True], p[1:] != p[:-1]])
    heads = np.flatnonzero(new_run)
    least = np.repeat(np.minimum.reduceat(d, heads), np.diff([*heads, len(d)]))
    gram_heads = np.flatnonzero(new_gram)
    shared = (np.add.reduceat(new_run.astype(np.int64), gram_heads) > 1) & (np.minimum.reduceat(d, gram_heads) < np.maximum.reduceat(d, gram_heads))
    return order, least < d, np.repeat(shared, np.diff([*gram_heads, len(d)]))


def _small(numbers: np.ndarray) -> bytes:
    """Integers in the narrowest type that holds them, behind that type's letter; first bytes first, so zeros lie together.

    Most of these numbers are small, and entropy coding takes a third of their bytes away.
    """
    kind = np.result_type(*(np.min_scalar_type(int(x)) for x in (numbers.min(initial=0), numbers.max(initial=0))))
    kind = kind if kind.kind in "iu" else np.dtype(np.int64)
    return kind.char.encode() + zlib.compress(numbers.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes(), 1)


def _wide(packed: bytes) -> np.ndarray:
    kind = np.dtype(packed[:1].decode())
    planes = np.frombuffer(zlib.decompress(packed[1:]), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0].astype(np.int64)


def _packed(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Documents (as differences), first suffixes and spans of some runs."""
    return _small(np.diff(doc, prepend=0)), _small(first), _small(last - first)


def _joined(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in text order, with those that follow one another without a gap made one."""
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1)
    return doc[new[:-1]], first[new[:-1]], last[new[1:]]


def _dealt(found: list[tuple[int, np.ndarray]], shards: int) -> Iterator[pd.DataFrame]:
    """Settle the repeats among one task's documents and pack the rest for its shards."""
    doc = np.repeat([d for d, _ in found], [r.shape[1] for _, r in found]).astype(np.int64)
    gram, print_, first, last = np.concatenate([r for _, r in found], axis=1)
    if not len(doc):
        return
    order, repeated, _ = _earlier(gram, print_, doc)
    old = np.sort(order[repeated])
    own = int(doc[0]) % shards  # settled runs only pass through a shard; any will do
    packed = [(own, True, b"", b"", *_packed(*_joined(doc[old], first[old], last[old])))]
    rest = np.sort(order[~repeated])
    shard = gram[rest] % np.uint64(shards)
    rest, shard = rest[(by := np.argsort(shard, kind="stable"))], shard[by]
    cuts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
    for name, at in zip(shard[cuts].tolist(), np.split(rest, cuts[1:])):
        # with more data come more shards, so 32 bits each of gram and fingerprint always tell a shard's runs apart
        packed.append((name, False, (gram[at] >> _U32).astype("<u4").tobytes(), (print_[at] >> _U32).astype("<u4").tobytes(), *_packed(doc[at], first[at], last[at])))
    yield pd.DataFrame(packed, columns=_NAMES)


def _deal(rows: DataFrame, shards: int, length: int) -> DataFrame:
    """Runs of ``doc_id, text`` rows, or their single suffixes where a column ``wanted`` names ranges."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held = [], 0
        for batch in batches:
            wanted = batch["wanted"] if "wanted" in batch else [None] * len(batch)
            for doc, text, ranges in zip(batch["doc_id"], batch["text"], wanted):
                made = runs(text, length) if ranges is None else suffixes(text, ranges, length)
                found.append((doc, made))
                held += made.shape[1]
                if held >= _FLUSH:
                    yield from _dealt(found, shards)
                    found, held = [], 0
        if found:
            yield from _dealt(found, shards)

    return rows.mapInPandas(task, _ROWS)


def _settle(dealt: DataFrame) -> DataFrame:
    """``doc_id, first, last, again``: suffixes with an earlier copy, and (``again``) runs to take apart."""

    def unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = lambda c, use=lambda x: x: np.concatenate([np.zeros(0, np.int64), *(use(_wide(x)) for x in rows[c])])
        first = whole("firsts")
        return whole("docs", np.cumsum), first, first + whole("spans")

    def shard(group: pd.DataFrame) -> pd.DataFrame:
        parts = [(*unpacked(group[group["settled"]]), False)]
        open_ = group[~group["settled"]]
        if len(open_):
            gram, print_ = (np.frombuffer(b"".join(open_[c]), "<u4") for c in ("grams", "prints"))
            doc, first, last = unpacked(open_)
            order, repeated, ambiguous = _earlier(gram, print_, doc)
            parts += [(doc[at], first[at], last[at], again) for at, again in ((order[repeated], False), (order[~repeated & ambiguous], True))]
        return pd.concat([pd.DataFrame({"doc_id": d, "first": f.astype(np.int32), "last": l.astype(np.int32), "again": again}) for d, f, l, again in parts])

    return dealt.groupBy("shard").applyInPandas(shard, "doc_id bigint, first int, last int, again boolean")


def _with_text(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")


def repeated_suffixes(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, first, last``: ranges of byte offsets at which ``length`` bytes start that also start in an earlier document."""
    texts = _with_text(docs)
    shards = texts.count() // _DOCS_PER_SHARD + 1
    # a table in the shared folder takes a fraction of a checkpoint's room
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "repeats")
    _settle(_deal(texts, shards, length)).write.parquet(path)
    coarse = spark.read.parquet(path)
    wanted = coarse.where("again").groupBy("doc_id").agg(_ranges().alias("wanted"))
    fine = _settle(_deal(texts.join(wanted, "doc_id"), shards, length))
    return coarse.where("NOT again").drop("again").unionByName(fine.where("NOT again").drop("again"))


def cut_repeats(text: str, starts: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes went, and in how many stretches."""
    raw = np.frombuffer(text.encode(), np.uint8)
    gone = _marked(len(raw), starts, length - 1)
    return raw[~gone].tobytes(), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(raw) else 0


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut what earlier documents already hold out of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, ``kept`` (binary, UTF-8 bytes; a cut may fall inside a
    character), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of
    removed stretches. Passages never cross documents, and repeats within one
    document stay. Rows without doc_id are returned whole; rows that share a
    doc_id never shorten one another and must hold the same text.
    """
    starts = repeated_suffixes(docs, length).groupBy("doc_id").agg(_ranges().alias("starts"))

    @F.pandas_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, starts):
            raw = (text or "").encode()
            if found is None:
                out.append((raw, len(raw), 0, 0))
            else:
                kept, gone, spans = cut_repeats(text or "", found, length)
                out.append((kept, len(raw), gone, spans))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # read just as the search reads them, so Spark shuffles the texts once for both
    joined = _with_text(docs).join(starts, "doc_id", "left")
    others = docs.where("doc_id IS NULL OR text IS NULL").select("doc_id", "text", F.lit(None).cast(starts.schema["starts"].dataType).alias("starts"))
    joined = joined.unionByName(others)
    return joined.select("doc_id", cut("text", "starts").alias("c")).select("doc_id", "c.*")
