"""Toxic sentences found from document labels, by multiple-instance learning.

Labels say whether a document is toxic, not where. A logistic model scores each
sentence by the words in it and their stems, and the noisy-or of the sentence scores,
``1 - (1 - p1)(1 - p2)...``, is the document's score: one toxic sentence is
enough, and a long harmless text is not held against its length. Fitting the
document scores to the labels teaches the model which sentences are to blame.

The model is fitted in one task on a bounded sample of the labelled documents
(``max_documents``). Scoring runs over all documents.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
_START = -6.0  # a sentence without known words is almost surely harmless

Model = dict[str, float]  # weight by feature; the empty text holds the intercept


def word_features(word: str) -> tuple[str, ...]:
    """The word itself and its first four and five letters, which inflected forms share (marked with a dash)."""
    return (word, word[:4] + "-", word[:5] + "-")


class WordWeights(dict):
    """Summed feature weights by word, filled as words occur; bounded by starting over."""

    def __init__(self, model: Model, most: int = 1 << 18):
        super().__init__()
        self._model, self._most = model, most

    def __missing__(self, word: str) -> float:
        if len(self) >= self._most:
            self.clear()
        self[word] = total = sum([self._model.get(f, 0.0) for f in word_features(word)])
        return total


def sentence_scores(text: str, weights: WordWeights, base: float) -> Iterator[tuple[int, int, float]]:
    """``start, end, probability`` of each sentence of a text that holds a word."""
    for m in _SENTENCE.finditer(text):
        words = set(_WORD.findall(m[0].lower()))
        if words:
            logit = base + sum(map(weights.__getitem__, words))
            yield m.start(), m.end(), 1 / (1 + math.exp(-min(max(logit, -30.0), 30.0)))


def telling_features(held: Iterable[np.ndarray], features: int, toxic: np.ndarray, min_documents: int = 3, deviations: float = 3.0) -> np.ndarray:
    """Which features toxic documents hold in clearly larger numbers than their share of all documents explains."""
    seen, bad = np.zeros(features), np.zeros(features)
    for numbers, y in zip(held, toxic):
        seen[numbers] += 1
        bad[numbers] += y
    expected = seen * (toxic.mean() if len(toxic) else 0.0)
    return (bad > 0) & (seen >= min_documents) & (bad - expected >= deviations * np.sqrt(expected))


def fit(texts: list[str], labels: list[int], epochs: int = 15, rate: float = 0.5) -> Model:
    """Weights that fit the noisy-or of sentence scores to the document labels, by AdaGrad over small batches."""
    y = np.array(labels, float)
    # words and features are numbered as they come, and sentences kept as tuples of word numbers, to save memory
    words, names = defaultdict(count().__next__), defaultdict(count().__next__)
    docs = [[tuple({words[w] for w in _WORD.findall(s.lower())}) for s in _SENTENCE.findall(t)] for t in texts]
    of_word = [[names[f] for f in word_features(w)] for w in words]
    # one document's features at a time, since all of them take more memory than the texts
    held = (np.unique([f for w in set(chain(*d)) for f in of_word[w]]).astype(int) for d in docs)
    telling = telling_features(held, len(names), y)
    known = [name for name, told in zip(names, telling) if told]
    place = (np.cumsum(telling) - 1).tolist()
    of_word = [[place[f] for f in numbers if telling[f]] for numbers in of_word]
    # sentences as feature lists; a document's sentences without any telling feature are one empty list and their number
    bags, plain = [], []
    for d in docs:
        told = [bag for s in d if (bag := [f for w in s for f in of_word[w]])]
        plain.append(sum(map(bool, d)) - len(told))
        bags.append([[], *told])
    plain = np.array(plain, float)
    weights, squares = np.zeros(len(known) + 1), np.full(len(known) + 1, 1e-6)
    weights[-1] = _START
    order = np.random.default_rng(0)
    usable = np.array([i for i, d in enumerate(docs) if any(d)], int)
    for _ in range(epochs):
        for batch in np.array_split(order.permutation(usable), len(usable) // 64 + 1):
            sentences = [s for i in batch for s in bags[i]]
            owner = np.repeat(np.arange(len(batch)), [len(bags[i]) for i in batch])
            times = np.ones(len(sentences))
            times[np.cumsum([0, *(len(bags[i]) for i in batch)])[:-1]] = plain[batch]
            rows = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
            cols = np.fromiter((w for s in sentences for w in s), int, len(rows))
            logits = weights[-1] + np.bincount(rows, weights[cols], len(sentences))
            p = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            clean = np.exp(np.bincount(owner, times * np.log1p(-np.minimum(p, 1 - 1e-12)), len(batch)))
            # slope of the log-likelihood with regard to each sentence's logit
            slope = times * p * np.where(y[batch] > 0, clean / np.clip(1 - clean, 1e-9, 1), -1.0)[owner] / max(1, len(batch))
            step = np.bincount(cols, slope[rows], len(weights))
            step[-1] = slope.sum()
            squares += step**2
            weights += rate * step / np.sqrt(squares)
    return dict(zip([*known, ""], weights.tolist()))


def train(labelled: DataFrame, max_documents: int = 20_000) -> Model:
    """Fit the model to ``text, toxic`` rows; of more than ``max_documents``, the ones with the smallest hashes are used.

    Rows with a NULL label are ignored. Without any labelled row the model
    calls everything harmless. The model holds one weight per telling feature of
    the sampled texts, so its size is bounded by the sample's.
    """
    rows = labelled.where("toxic IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = rows.orderBy(F.xxhash64("text"), "toxic").limit(max_documents)

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        model = fit(both["text"].tolist(), both["toxic"].astype(int).tolist())
        yield pd.DataFrame({"word": list(model), "weight": list(model.values())})

    fitted = sample.coalesce(1).mapInPandas(fit_all, "word string, weight double")
    return {r.word: r.weight for r in fitted.collect()}


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, ``score`` (0 to 1; 0 for a text without words), and the
    most toxic sentence as ``worst_start``, ``worst_end`` (character offsets)
    and ``worst_score``, NULL for a text without words.
    """
    return docs.select("doc_id", scorer(docs, model)("text").alias("s")).select("doc_id", "s.*")


def keep_harmless(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    return docs.where(scorer(docs, model)("text")["score"] < threshold)


def scorer(docs: DataFrame, model: Model):
    """The column function behind ``score``, sharing ``model`` with all tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, worst_start bigint, worst_end bigint, worst_score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        out, model = [], shared.value
        weights, base = WordWeights(model), model.get("", _START)
        for text in texts:
            clean, worst = 1.0, (None, None, None)
            for start, end, p in sentence_scores(text or "", weights, base):
                clean *= 1 - p
                if worst[2] is None or p > worst[2]:
                    worst = (start, end, p)
            out.append((1 - clean, *worst))
        frame = pd.DataFrame(out, columns=["score", "worst_start", "worst_end", "worst_score"])
        return frame.astype({"worst_start": "Int64", "worst_end": "Int64", "worst_score": "float64"})

    return scored


def is_held_out(doc_id: str = "doc_id", folds: int = 5):
    """One document in ``folds``, by a checksum of its id; these never teach the model. FALSE for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> Model:
    """Fit the model to the labelled documents that are not held out (``labels`` has ``doc_id, toxic``).

    Of more than ``max_documents`` labels, the ones with the smallest hashes
    are used. They are chosen before any text is read.
    """
    known = labels.where("toxic IS NOT NULL").where(~is_held_out()).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), max_documents)
