"""Exact byte-pair encoding in linear time, and decoding from an offset table.

Merging pairs in rank order takes repeated passes over a word. This encoder
walks each word once instead: an Aho-Corasick automaton gives the longest token
starting at a position, and a candidate is accepted only if merging could
have left it next to the token before it. That compatibility is looked up in a
table of pairs, filled as pairs occur. When no shorter candidate fits, the
encoder steps back one token.

Words repeat, so each worker keeps the encodings of recent words in a bounded
cache.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

WORD_END = "</w>"
_END = "\0"  # stands for the word end inside the automaton; byte characters are all printable
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_PIECES = regex.compile(_PATTERN)
_NORMAL = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
_SPLIT = pre_tokenizers.Split(Regex(_PATTERN), "removed", invert=True)
_LATER = re.compile("[^\0-\u052f]")  # beyond Latin, Greek and Cyrillic, whose tables are complete
_AT_ONCE = 256  # documents whose tokens are held together
_SPACE = regex.compile(r"\s+")
_COUNT, _IDS, _DECODED = map(itemgetter, range(3))  # parts of an encoded word
_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to str.split() alone


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    moved = {b: chr(0x100 + n) for n, b in enumerate(others)}
    return [moved.get(b, chr(b)) for b in range(256)]


def _split(text: str) -> list[str]:
    return _SPACE.split(text) if _SEPARATORS.search(text) else text.split()


def _pieces(word: str) -> list[str]:
    """Normalise a word and cut it into runs of letters, single digits, contractions and runs of other characters."""
    if word.isascii():
        return [word.lower()] if word.isalpha() else _PIECES.findall(word.lower())
    if _LATER.search(word) and any(unicodedata.category(c) == "Cn" for c in word):
        # characters newer than Python's own tables: classified as the tokenizers library classifies them
        plain = _NORMAL.normalize_str(word)
        return [piece for piece, _ in _SPLIT.pre_tokenize_str(plain)]
    # upper-case sigma has one lower-case form here, wherever it stands
    return _PIECES.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())


class Recent(dict):
    """Results of ``make`` by key. When full, it drops the half that came first; common keys soon return."""

    def __init__(self, make, most: int = 1 << 18):
        super().__init__()
        self._make, self._most = make, most

    def __missing__(self, key):
        if len(self) >= self._most:
            late = list(self.items())[self._most // 2 :]
            self.clear()
            self.update(late)
        self[key] = made = self._make(key)
        return made


class WordBpe:
    """A lower-casing BPE vocabulary with word ends, read from a tokenizer file.

    Token ids must follow the merge order, as in vocabularies written by a BPE
    trainer; the constructor checks this.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._bytes = dict(enumerate(byte_characters()))
        atoms = len(vocab) - len(merges)
        self._parts = {i: (i, i) for i in range(atoms)}  # the two tokens that a merge joined; an atom is its own
        self._pairs: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            if vocab[left + right] != atoms + rank:
                raise ValueError(f"token ids of {path} do not follow its merges")
            self._pairs[vocab[left], vocab[right]] = atoms + rank
            self._parts[atoms + rank] = (vocab[left], vocab[right])
        self._ids = {(t[: -len(WORD_END)] + _END if t.endswith(WORD_END) else t): i for t, i in vocab.items()}
        self._text = {i: t for t, i in self._ids.items()}
        self._tokens = ahocorasick.Automaton()
        # a character that is no token itself stands for None, so that a search never passes over it
        for t, i in (dict.fromkeys([*self._bytes.values(), _END]) | self._ids).items():
            self._tokens.add_word(t, i)
        self._tokens.make_automaton()
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        spelled = [names.get(i, "") + " " for i in range(max(names) + 1)]
        self._names = [str(i) for i in range(len(spelled))]
        self._spelled, self._offsets = "".join(spelled), np.cumsum([0, *map(len, spelled)]).tolist()
        self._lengths = {i: len(t) for i, t in self._text.items()}
        self._compatible = Recent(lambda pair: self._fits(*pair))
        self._shorter = Recent(self._prefix)
        self._words = Recent(self._encode_word)
        self._pieces = Recent(lambda piece: self._told(self.encode_piece(piece)))

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging in rank order can leave these two tokens side by side.

        Both are taken apart, the later merge first. If at any stage the two
        tokens at the seam would have merged earlier than the merge just
        undone, the seam could not have survived.
        """
        undone = len(self._parts) + 1
        while True:
            if self._pairs.get((left, right), undone) < undone:
                return False
            left_atom, right_atom = self._parts[left][0] == left, self._parts[right][0] == right
            if left_atom and right_atom:
                return True
            if not left_atom and (right_atom or left > right):
                undone, left = left, self._parts[left][1]
            else:
                # merges of equal rank run from left to right, so the seam's own merge comes first on a tie
                undone, right = right + 1, self._parts[right][0]

    def _prefix(self, token: int) -> int | None:
        """The longest token that begins ``token`` and is shorter."""
        text = self._text[token]
        return next((self._ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self._ids), None)

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece of text without white space, already normalised."""
        text = piece.encode().decode("latin-1").translate(self._bytes) + _END
        size = len(text)
        longest, lengths, shorter, compatible = self._tokens.iter_long, self._lengths, self._shorter, self._compatible
        out: list[int] = []
        dead: set[int] = set()  # positions from which the rest cannot be encoded
        at, token = 0, next(longest(text))[1]
        while at < size:
            while token is not None:
                end = at + lengths[token]
                if end not in dead and (not out or compatible[out[-1], token]):
                    break
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = out.pop()
                at -= lengths[token]
            else:
                out.append(token)
                at = end
                token = next(longest(text, at))[1] if at < size else None
        return out

    def _told(self, ids: list[int]) -> tuple[int, str, str]:
        """Number of tokens, their ids as text, and the text decoded from them."""
        names = self._names
        return len(ids), " ".join([names[i] for i in ids]), self.decode(ids)

    def _encode_word(self, word: str) -> tuple[int, str, str]:
        """The tokens of one word between white space, as :meth:`_told` gives them."""
        pieces = [self._pieces[piece] for piece in _pieces(word)]
        if len(pieces) == 1:  # most words; both caches then hold the same strings
            return pieces[0]
        return sum([p[0] for p in pieces]), " ".join([p[1] for p in pieces]), " ".join([p[2] for p in pieces])

    def _encoded(self, text: str) -> list[tuple[int, str, str]]:
        """Each word and special token of a text, as :meth:`_told` gives them."""
        parts = self._special.split(text) if self._special and any(s in text for s in self.special) else [text]
        out = []
        for n, part in enumerate(parts):
            out += [self._told([self.special[part]])] if n % 2 else filter(_COUNT, map(self._words.__getitem__, _split(part)))
        return out

    def encode(self, text: str) -> list[int]:
        return self.encode_and_decode(text)[0].tolist()

    def encode_and_decode(self, text: str) -> tuple[np.ndarray, str]:
        """Token ids as int32, and the text decoded from them."""
        words = self._encoded(text)
        return np.array(" ".join(map(_IDS, words)).split(), np.int32), " ".join(map(_DECODED, words))

    def decode(self, ids: list[int]) -> str:
        """The tokens' spellings, joined by single spaces."""
        at = self._offsets
        return "".join([self._spelled[at[i] : at[i + 1]] for i in ids])[:-1]

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, SHA-256 of the space-joined ids, SHA-256 of the decoded text."""
        words = self._encoded(text)
        sha = lambda part: hashlib.sha256(" ".join(map(part, words)).encode()).hexdigest()
        return sum(map(_COUNT, words)), sha(_IDS), sha(_DECODED)


@lru_cache(2)
def load(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once per worker process."""
    return WordBpe(path)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>), the whole text's tokens, for every row of ``docs`` (``doc_id, text``).

    ``path`` names the tokenizer file, which every worker must be able to
    open. An empty text has no tokens.
    """

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(path)
        for texts in batches:
            for start in range(0, len(texts), _AT_ONCE):  # tokens take several times the room of their text
                part = texts.iloc[start : start + _AT_ONCE]
                yield pd.Series([bpe.encode_and_decode(t or "")[0] for t in part], dtype=object)

    return docs.select("doc_id", ids("text").alias("ids"))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, text``: the decoded text of every row of ``doc_id, ids``."""

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        bpe = load(path)
        return pd.Series([bpe.decode([] if i is None else list(i)) for i in ids], dtype=object)

    return encoded.select("doc_id", text("ids").alias("text"))


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``docs`` (``doc_id, text``): the tokens, and the text decoded from them."""

    @F.pandas_udf("ids array<int>, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load(path)
        for texts in batches:
            for start in range(0, len(texts), _AT_ONCE):
                yield pd.DataFrame([bpe.encode_and_decode(t or "") for t in texts.iloc[start : start + _AT_ONCE]], columns=["ids", "text"])

    return docs.select("doc_id", both("text").alias("b")).select("doc_id", "b.*")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode every text and decode it again, keeping only digests: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe = load(path)
        return pd.DataFrame([bpe.digest(t or "") for t in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
