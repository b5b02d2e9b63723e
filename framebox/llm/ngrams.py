"""N-gram language model with interpolated modified Kneser-Ney smoothing, for scoring texts.

Spark counts the n-grams; each task adds up its own texts first and deals the
sums out by a hash of all words of an n-gram, so that a frequent word does not
fill one task. From the n-grams of one length follow those one word shorter:
how many words come before each, and how often what comes after it. They are
dealt out and stored in the same way, down to single words, as sorted hash
arrays in a shared folder. Scoring tasks map those files into memory, so all
tasks of a machine share one copy in its page cache, and look n-grams up by
binary search.

A word is known by 47 bits of its hash, or by a short number if it is among
the most frequent ones of a sample; the numbers only save space, and every
n-gram of every text is counted. The count of a word after others is
discounted by an amount that depends on the count, and the discounted mass goes
to its probability after one word less. There, and down to single words, an
n-gram counts once for each word that comes before it. The discount of single
words goes to all words alike, with one place for unseen ones.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END, START = 1, 2  # what stands for the end of a text and the places before its first word
ORDER = 3
# what is known of an n-gram: its count (of words before it, if shorter than the longest), how often it occurs,
# and of the n-grams that continue it the sum of their counts and how many counts are 1, 2 and more
_COUNT, _OCCURS, _TOTAL, _SPREAD = 0, 1, 2, slice(3, 6)
_FLUSH = 1 << 20  # n-grams a task adds up before it passes them on
_BYTES_PER_SHARD = 3 << 20  # of training text
_SAMPLE_DOCS, _NUMBERED = 4096, 1 << 16  # texts that frequent words are taken from, and how many words get numbers
_COLUMNS = ["shard", "n", "grams", "length", "sums"]
_ROWS = "shard bigint, n bigint, grams binary, length int, sums array<bigint>"
_PARTS = ("starts", "rest", "code", "table", "large_at", "large")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordIds(dict):
    """Ids by word, for the words that a task meets; bounded by starting over.

    ``numbers`` has the short ids of frequent words by their hashes.
    """

    def __init__(self, numbers: dict[int, int] | None = None):
        super().__init__()
        self.numbers = numbers or {}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 19:
            self.clear()
        hashed = xxhash.xxh64_intdigest(word) >> 17 | 1 << 47  # beyond all numbers
        self[word] = made = self.numbers.get(hashed, hashed)
        return made


def token_ids(text: str, ids: _WordIds) -> np.ndarray:
    """Ids of the words between ASCII white space, A-Z lower-cased, and END."""
    words = text.encode().lower().split()
    out = np.full(len(words) + 1, END, np.uint64)
    out[:-1] = np.fromiter(map(ids.__getitem__, words), np.uint64, len(words))
    return out


def _grams(tokens: list[np.ndarray], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``order - 1`` words before each token and the tokens, as columns, and the number of each token's text."""
    last = np.concatenate(tokens)
    sizes = np.array([len(t) for t in tokens])
    place = np.arange(len(last)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = [np.where(place >= back, np.roll(last, back), np.uint64(START)) for back in range(order - 1, 0, -1)]
    return [*before, last], np.repeat(np.arange(len(tokens)), sizes)


def _key(words: list[np.ndarray]) -> np.ndarray:
    """64-bit hashes of n-grams given as columns of words."""
    key = np.zeros(len(words[0]), np.uint64)
    for word in words:
        key = (key ^ word) * _MIX
        key ^= key >> np.uint64(29)
    return key


def _summed(words: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Keys of the distinct n-grams in order, their words, and the sums of their rows of ``values``."""
    order = np.argsort(key := _key(words))
    key, values = key[order], values[order]
    if len(key):
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        values = np.stack([np.add.reduceat(column, heads) for column in values.T], axis=1)
        key, order = key[heads], order[heads]
    return key, [w[order] for w in words], values


@lru_cache(16)
def _edges(shards: int) -> np.ndarray:
    return np.array([-(-(i << 64) // shards) for i in range(shards)], np.uint64)


def _by_shard(key: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shards of sorted hashes, each an equal range of them, and where they lie."""
    cuts = [*np.searchsorted(key, _edges(shards)).tolist(), len(key)]
    for shard, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if start < end:
            yield shard, slice(start, end)


def _packed(words: list[np.ndarray], values: np.ndarray, shards: int) -> pd.DataFrame:
    """The distinct n-grams with their sums, a row for each shard.

    In order of their first words, and byte by byte, they compress to a third.
    """
    key, words, values = _summed(words, values)
    rows = []
    for shard, at in _by_shard(key, shards):
        at = at.start + np.argsort(words[0][at])
        ids = np.stack([np.diff(words[0][at], prepend=np.uint64(0)), *(w[at] for w in words[1:])]).astype("<u8")
        sums = values[at].T.astype(np.min_scalar_type(values[at].max()))
        planes = b"".join(c.view(np.uint8).reshape(*c.shape, -1).transpose(0, 2, 1).tobytes() for c in (ids, np.ascontiguousarray(sums)))
        rows.append((shard, len(at), zstandard.compress(planes, 1), 0, None))
    return pd.DataFrame(rows, columns=_COLUMNS)


def _unpacked(group: pd.DataFrame, length: int, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    ids, sums = [np.zeros((length, 0), np.uint64)], [np.zeros((width, 0), np.int64)]
    for n, grams in zip(group["n"], group["grams"]):
        if n:
            planes = np.frombuffer(zstandard.decompress(grams), np.uint8).reshape(-1, n)
            for columns, part, found in ((length, planes[:8 * length], ids), (width, planes[8 * length:], sums)):
                part = part.reshape(columns, -1, n).transpose(0, 2, 1).copy()
                found.append(part.view(f"<u{part.shape[2]}")[:, :, 0])
            ids[-1][0] = np.cumsum(ids[-1][0], dtype=np.uint64)
    return list(np.concatenate(ids, axis=1)), np.concatenate(sums, axis=1, dtype=np.int64, casting="unsafe").T


def _sorted_keys(key: np.ndarray) -> dict[str, np.ndarray]:
    """Sorted numbers in half their space: where those with the same leading bits start, and the 32 bits after these."""
    bits = max(1, (len(key) // 16).bit_length())
    starts = np.searchsorted(key >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    return {"starts": starts.astype(np.uint32), "rest": (key << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)}


def _rows_of(key: np.ndarray, starts: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes ``key`` are stored, and in which rows, by binary search among those with the same leading bits."""
    if not len(rest):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = (len(starts) - 1).bit_length() - 1
    lead, want = (key >> np.uint64(64 - bits)).astype(np.int64), (key << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    low, end = starts[lead].astype(np.int64), starts[lead + 1].astype(np.int64)
    high = end
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        right = (low < high) & (rest[np.minimum(middle, len(rest) - 1)] < want)
        low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
    found = np.flatnonzero((low < end) & (rest[np.minimum(low, len(rest) - 1)] == want))
    return found, low[found]


def _short_stats(stats: np.ndarray) -> dict[str, np.ndarray]:
    """Rows of numbers as one byte each, the place among the 255 most common rows; the others in full."""
    eight = np.zeros((len(stats), 8), np.uint8)
    eight[:, :stats.shape[1]] = np.minimum(stats, 255)
    kinds, kind, times = np.unique(eight.view("<u8")[:, 0], return_inverse=True, return_counts=True)
    common = np.argsort(-times, kind="stable")[:255]
    code = np.full(len(kinds), 255, np.uint8)
    code[common] = np.arange(len(common))
    code = code[kind]
    code[(stats >= 255).any(axis=1)] = 255
    large = np.flatnonzero(code == 255)
    table = np.zeros((256, stats.shape[1]), np.int64)
    table[:len(common)] = kinds[common].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :stats.shape[1]]
    return {"code": code, "table": table, "large_at": large, "large": stats[large]}


def _save(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays under their final names in one step each, so a repeated task replaces whole files."""
    os.makedirs(folder, exist_ok=True)
    for part, array in arrays.items():
        draft = f"{folder}/{name}-{part}.{uuid.uuid4().hex}"
        with open(draft, "wb") as f:
            np.save(f, array)
        os.replace(draft, f"{folder}/{name}-{part}.npy")


def _kinds(counts: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def discounts(kinds: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4.

    Where counts are too few for the estimates, half of one is taken off.
    """
    n1, n2, n3, n4 = kinds
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.01, [0.99, 1.99, 2.99])])


@dataclass(frozen=True)
class Model:
    """Where the arrays are and the totals of the training texts."""

    folder: str
    shards: int
    order: int
    kinds: tuple[tuple[int, ...], ...]  # how many counts are 1, 2, 3 and 4, by length of the n-gram
    numbers: dict[int, int]  # short ids of frequent words
    pairs: int  # distinct pairs
    words: int  # distinct tokens
    tokens: int


@lru_cache(4096)
def _mapped(folder: str, name: str) -> list[np.ndarray]:
    """The arrays of a shard. All shards have files, so a missing one is an error and not a shard without n-grams."""
    return [np.load(f"{folder}/{name}-{part}.npy", mmap_mode="r") for part in _PARTS]


def _stats(model: Model, words: list[np.ndarray]) -> np.ndarray:
    """What the model knows of n-grams given as columns of words; zeros for unseen ones."""
    order = np.argsort(key := _key(words))
    key = key[order]  # neighbouring searches touch the same pages
    out = np.zeros((len(key), 1 if len(words) == model.order else 6), np.int64)
    for shard, at in _by_shard(key, model.shards):
        starts, rest, code, table, large_at, large = _mapped(model.folder, f"{len(words)}-{shard}")
        found, row = _rows_of(key[at] * np.uint64(model.shards), starts, rest)
        codes = code[row]
        values = table[codes]
        over = codes == 255
        values[over] = large[np.searchsorted(large_at, row[over])]
        out[order[at][found]] = values
    return out


def score_tokens(model: Model, known: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
    """Log10 probabilities of tokens.

    ``known`` has what the model knows of each token, of the token with the
    word before it, and so on; ``before`` the same of the words before the token.
    """
    off = discounts(list(model.kinds[0]))
    ones, twos = model.kinds[0][:2]
    spare = off[1] * ones + off[2] * twos + off[3] * (model.words - ones - twos)
    share = 1.0 / (model.words + 1)
    count = known[0][:, _COUNT]
    p = (count - off[np.minimum(count, 3)] + spare * share) / model.pairs if model.pairs else np.full(len(count), share)
    for length in range(2, model.order + 1):
        count, context = known[length - 1][:, _COUNT], before[length - 2]
        off = discounts(list(model.kinds[length - 1]))
        total = context[:, _TOTAL]
        p = np.where(total > 0, (count - off[np.minimum(count, 3)] + context[:, _SPREAD] @ off[1:] * p) / np.maximum(total, 1), p)
    return np.log10(p)


def _frequent_words(texts: DataFrame) -> dict[int, int]:
    """Numbers for the most frequent words of ``texts``, by their hashes."""
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = _WordIds()
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"word": token_ids(text, ids)[:-1].astype(np.int64)})

    counts = texts.mapInPandas(hashes, "word bigint").groupBy("word").count()
    top = counts.orderBy(F.desc("count"), "word").limit(_NUMBERED).collect()
    return {r.word: number for number, r in enumerate(top, START + 1)}


def train(docs: DataFrame, folder: str, order: int = ORDER) -> Model:
    """Count the n-grams of up to ``order`` words (at least 2) in ``docs`` (``text``) and store the model in ``folder``.

    ``folder`` is a new folder that the driver and all workers reach as a
    mounted path, given as such or as a ``file:`` URI.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    where = urlparse(folder)
    if where.scheme not in ("", "file"):
        raise ValueError("the model's folder must be a path that every worker has mounted")
    folder = where.path
    texts = docs.where("text IS NOT NULL").select("text").unionByName(docs.where("text IS NULL").select(F.lit("").alias("text")))
    size, n = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    shards = size // _BYTES_PER_SHARD + 1
    numbers = _frequent_words(texts.sample(min(1.0, _SAMPLE_DOCS / max(n, 1)), seed=1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, tokens, held = _WordIds(numbers), [], 0

        def passed_on() -> pd.DataFrame:
            words, _ = _grams(tokens, order)
            return _packed(words, np.ones((len(words[0]), 1), np.int64), shards)

        for batch in batches:
            for text in batch["text"]:
                tokens.append(token_ids(text, ids))
                held += len(tokens[-1])
                if held >= _FLUSH:
                    yield passed_on()
                    tokens, held = [], 0
        if tokens:
            yield passed_on()

    def storing(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def store(group: pd.DataFrame) -> pd.DataFrame:
            key, words, stats = _summed(*_unpacked(group, length, 1 if length == order else 6))
            times = stats[:, _COUNT]
            occurs = times if length == order else stats[:, _OCCURS]
            shard = group["shard"].iloc[0]
            _save(folder, f"{length}-{shard}", _sorted_keys(key * np.uint64(shards)) | _short_stats(stats))
            sums = [*_kinds(times), int(times.sum()), int((times > 0).sum()), int(occurs.sum())]
            told = pd.concat([group[group["length"] > 0], pd.DataFrame([(shard, 0, None, length, sums)], columns=_COLUMNS)])
            if length == 1:
                return told
            seen = times > 0  # the places before a text are no n-gram of their own
            words, times, occurs = [w[seen] for w in words], times[seen], occurs[seen]
            none = np.zeros_like(times)
            first = np.stack([none, none, times, times == 1, times == 2, times > 2], axis=1)
            last = np.stack([none + 1, occurs, none, none, none, none], axis=1)
            shorter = [np.concatenate(both) for both in zip(words[:-1], words[1:])]
            return pd.concat([told, _packed(shorter, np.concatenate([first, last]), shards)])

        return store

    every = docs.sparkSession.range(shards).selectExpr("id", "0L", "CAST(NULL AS BINARY)", "0", "CAST(NULL AS ARRAY<BIGINT>)")
    rows = texts.mapInPandas(count, _ROWS).union(every)
    for length in range(order, 0, -1):
        rows = rows.groupBy("shard").applyInPandas(storing(length), _ROWS)
    found = rows.groupBy("length").agg(*(F.sum(F.col("sums")[i]) for i in range(7))).orderBy("length").collect()
    return Model(folder, shards, order, tuple(tuple(r[1:5]) for r in found), numbers, *found[0][5:])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    that the training texts hold), ``base_score`` (each token by its own
    frequency, one added to all counts), ``score`` (the model's) and
    ``perplexity``. An empty text is one token, its end.
    """

    @F.pandas_udf("n_tokens bigint, n_known bigint, base_score double, score double, perplexity double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        ids, out, part, held = _WordIds(model.numbers), [], [], 0

        def scores() -> pd.DataFrame:
            # with a place before each text, what comes before a token is what was looked up for the last place
            words, text = _grams([np.concatenate([[np.uint64(START)], t]) for t in part], model.order)
            known = [_stats(model, words[-length:]) for length in range(1, model.order + 1)]
            token = np.flatnonzero(words[-1] != START)
            text, before, known = text[token], [k[token - 1] for k in known[:-1]], [k[token] for k in known]
            count, log_p = known[0][:, _OCCURS], score_tokens(model, known, before)
            base = np.log10((count + 1) / (model.tokens + model.words + 1))
            total = lambda x: np.bincount(text, x, len(part))
            n, found = total(np.ones(len(text))), total(log_p)
            return pd.DataFrame({"n_tokens": n.astype(int), "n_known": total(count > 0).astype(int), "base_score": total(base),
                                 "score": found, "perplexity": 10 ** np.minimum(-found / n, 300)})

        for text in texts:
            part.append(token_ids(text or "", ids))
            held += len(part[-1])
            if held >= _FLUSH // 2:
                out.append(scores())
                part, held = [], 0
        return pd.concat([*out, scores()] if part else out) if len(texts) else pd.DataFrame(
            {c: [] for c in ("n_tokens", "n_known", "base_score", "score", "perplexity")})

    return docs.select("doc_id", scored("text").alias("s")).select("doc_id", "s.*")
