"""Corpus operators against brute force, exact round trips, and odd tables."""

from __future__ import annotations

import dataclasses
import glob
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from framebox.llm import bpe, licenses, mixing, ngrams, personal_data, quality, repeats, simhash, toxicity, vector_links
from tests.llm.conftest import DOCS

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark, texts):
    rows = [(i, t, "en", f"s{i % 4}", None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def invented(seed, n, words=400, most=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeiou") for _ in range(rng.randint(1, 7))) for _ in range(words)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, most))) for _ in range(n)]


# every operator on odd rows and on an empty table: one result row per input row, no crash

LABELS = "doc_id bigint, quality int, toxic int"


def operators(spark, tmp):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (9, None, None)], LABELS)
    return {
        "mixing": mixing.taken_words,
        "quality": lambda d: quality.judge(d, labels),
        "simhash": simhash.near_duplicate_groups,
        "personal data": lambda d: personal_data.summarize(personal_data.find(d)),
        "masking": personal_data.mask,
        "licenses": licenses.find_licenses,
        "bpe": lambda d: bpe.round_trip(d, WORD_BPE),
        "ngrams": lambda d: ngrams.score(d, ngrams.train(d, f"{tmp}/model")),
        "toxicity": lambda d: toxicity.score(d, toxicity.train_on_labels(d, labels)),
        "repeats": repeats.remove_repeats,
    }


@pytest.mark.parametrize("name", ["mixing", "quality", "simhash", "personal data", "masking", "licenses", "bpe", "ngrams", "toxicity", "repeats"])
def test_odd_and_empty_tables(spark, odd_docs, no_docs, scratch_dir, name):
    assert operators(spark, scratch_dir)[name](odd_docs).count() == odd_docs.count()
    assert operators(spark, f"{scratch_dir}/none")[name](no_docs).count() == 0


def written(docs, folder):
    """``docs`` as a stored table."""
    docs.write.parquet(f"{folder}/docs")
    return docs.sparkSession.read.parquet(f"{folder}/docs")


def test_mix_reaches_targets_within_limits(spark):
    texts = ["w " * n for n in (500, 40, 30, 900, 0, 7, 300, 20, 60, 10, 1, 2)]
    rows = mixing.taken_words(table(spark, texts), block_words=16).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    # share out by weight again and again until no source is over its limit
    weight = dict(zip(sorted(size), (5, 2, 1, 5)))
    want, open_ = {}, set(size)
    while open_:
        left = sum(size.values()) - sum(want.values())
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * size[s]}
        want |= {s: 3.0 * size[s] for s in over} or {s: level * weight[s] for s in open_}
        open_ = open_ - over if over else set()
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) < 1 for s in want)


def test_schedule_keeps_proportions_in_every_stretch(spark):
    plan = spark.createDataFrame([(0, 5000), (1, 2000), (2, 1000), (3, 3)], "source_no int, words bigint")
    slots = mixing.schedule(plan, 10).orderBy("slot").collect()
    assert Counter(r.source_no for r in slots) == {0: 500, 1: 200, 2: 100, 3: 1}
    assert [r.block for r in slots if r.source_no == 1] == list(range(200))
    assert all(abs(sum(r.source_no == 0 for r in slots[a : a + 80]) - 50) <= 6 for a in range(0, 720, 40))


def test_mixed_documents_repeat_and_cut_texts(spark, scratch_dir):
    docs = table(spark, ["a b c d", " e  f\tg ", "h " * 40, "i j"])
    mixed = mixing.mixed_documents(written(docs, scratch_dir), block_words=16)
    assert mixed.columns == docs.columns
    planned = mixing.taken_words(docs, block_words=16).collect()
    taken = {r.doc_id: r.taken for r in planned}
    order = list(dict.fromkeys(r.doc_id for r in mixed.collect()))  # by first appearance
    assert order == [r.doc_id for r in sorted(planned, key=lambda r: r.slot if r.taken else 1e9) if r.taken]
    words = mixed.groupBy("doc_id").agg(F.sum(mixing.count_words("text")).alias("n"))
    assert {r.doc_id: r.n for r in words.collect()} == {i: n for i, n in taken.items() if n}


def test_binomial_tail_and_cutoffs(spark):
    for k, n, p in ((0, 10, 0.3), (2, 50, 0.2), (3, 1000, 0.02)):
        assert quality.chance_of_at_most(k, n, p) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))
    good = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(600)]
    junk = [" ".join(f"#{i}$%{j}" for j in range(60)) for i in range(60)]
    docs = table(spark, good + junk)
    labels = spark.createDataFrame([(i, int(i < 600), 0) for i in range(660)], LABELS)
    kept = {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()}
    assert kept == set(range(600))


def test_repeated_words_match_a_plain_count():
    for text in invented(3, 200, words=6):
        words = text.encode().split()
        seen = Counter(zip(words, words[1:], words[2:]))
        want = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(want)


def test_close_fingerprints_are_not_broadcast(spark):
    prints = spark.range(500).select(F.xxhash64("id").alias("fingerprint")).distinct()
    found = simhash.close_fingerprints(prints)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_groups_of_documents_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, "five six")], "doc_id bigint, text string")
    found = simhash.near_duplicate_groups(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}


@pytest.mark.parametrize("max_bits", [1, 3, 7])
def test_close_fingerprints_match_all_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(8)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    found = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), max_bits)
    assert {tuple(r) for r in found.collect()} == want


def test_one_document_of_each_near_duplicate_group_stays(spark, odd_docs, scratch_dir):
    kept = simhash.drop_near_duplicates(written(odd_docs, scratch_dir))
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 6, 7, None])


def test_different_documents_with_one_id_stay(spark, scratch_dir):
    texts = invented(14, 3, most=200)
    docs = spark.createDataFrame([(5, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[2]), (None, texts[2])], "doc_id bigint, text string")
    kept = simhash.drop_near_duplicates(written(docs, scratch_dir)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24))
    vectors = [c + rng.normal(size=24) * s for c in centres for s in (0.02, 0.05, 0.3, 0.3)]
    vectors += vectors[:5] + [np.zeros(24), np.full(24, np.nan)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [None, 1.0])]
    found = {r.vec_id: r for r in vector_links.near_duplicate_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    x = np.array(vectors[:-2])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in (len(x), len(x) + 1, 900, 901, 902))


def test_vector_links_are_found_in_a_crowd(spark):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    centre = unit(rng.normal(size=(1, 64)))
    spread = unit(rng.normal(size=(8000, 64)))
    crowd = unit(np.sqrt(0.8) * centre + np.sqrt(0.2) * unit(rng.normal(size=(4000, 64))))
    x = np.concatenate([spread, crowd])
    # partners at a cosine of 0.91, those of the crowd inside it
    at = np.concatenate([np.arange(300), np.arange(8000, 8900)])
    away = np.where(at[:, None] < 8000, rng.normal(size=(len(at), 64)), crowd[rng.integers(0, 4000, len(at))])
    away = unit(away - (away * x[at]).sum(1, keepdims=True) * x[at])
    x = np.concatenate([x, 0.91 * x[at] + np.sqrt(1 - 0.91**2) * away])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    group = {r.vec_id: r.component_id for r in vector_links.near_duplicate_groups(rows).collect()}
    assert np.mean([group[a] == group[12000 + i] for i, a in enumerate(at)]) >= 0.97


def _spans(text):
    out = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([ -]?[0-9])+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 8 <= len(digits) <= 15
                    or kind == "card" and (not 16 <= len(digits) <= 19 or sum(d - 9 * (d > 9) for d in doubled) % 10)):
                continue
            out.append((kind, m.start(), m.end()))
    return out


def test_fixed_formats_match_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["a@b.c", "_d@e.f", "x.y+z@", "@", ".", "1.2.3.4", "256.1.1.1", ".5.6.7.8", "007.0.0.1", "4111 1111-1111 1111", " ", "--", "5",
             "4111111111111111", "+1 (234) 555-0199", "+12", "(", "é", "字", "\n", "a", "0" * 30]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(1500)] + ["1 " * 20_000, "a" * 50_000]
    found = personal_data.find(table(spark, texts)).collect()
    assert all([tuple(s) for s in r.base] == _spans(texts[r.doc_id]) for r in found)


def test_patterns_learned_from_known_identifiers_find_new_ones(spark):
    # made-up identifiers: "member number" introduces addresses with a known format and codes without one
    known = [f"Today the member number 10.0.0.{i} was seen" for i in range(1, 30)]
    docs = table(spark, [*known, "Later the member number QX77-31 was seen", "It took about five hours4ever more"])
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find(docs).collect()}
    assert spans[29] == [("context", 24, 31)] and spans[30] == []
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[29] == "Later the member number [context] was seen" and masked[0] == "Today the member number [ip] was seen"


def test_patterns_are_learned_from_spaced_numbers_and_find_names(spark):
    # made-up phone numbers and user names; "talked about" introduces plain words as often as numbers
    known = [f"You can reach me under +1 (017) 555-77{i} or later we talked about +1 (018) 555-77{i}" for i in range(10, 40)]
    plain = [f"Then they talked about {w}" for w in ("rain", "wind", "snow", "sun", "fog", "hail", "heat", "frost", "storms", "clouds")]
    docs = table(spark, [*known, "Please reach Me  under jane_doe, thanks", *plain])
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[30] == "Please reach Me  under [context], thanks"
    assert [masked[i] for i in range(31, 41)] == plain


@pytest.mark.parametrize("text, steps", [
    ("mit", ["mit"]), ("mit or apache-2.0 and x", ["mit", "apache-2.0", "x", "and", "or"]), ("(a or b) with c", ["a", "b", "or", "c", "with"]),
    ("a and", None), ("(a", None), ("or a", None), ("", None), ("mit some prose", ["mit"])])
def test_licence_expressions(text, steps):
    assert licenses.postfix(text) == steps


def test_licence_phrases_match_a_plain_search():
    rng = random.Random(2)
    words = "gnu general public license apache cc by mit License, (MIT) é".split(" ")
    for _ in range(500):
        text = rng.choice([" ", "-", "\n"]).join(rng.choice(words) for _ in range(rng.randint(0, 30)))
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        starts = sorted(i for p in licenses.PHRASES for i in range(len(tokens)) if tokens[i : i + len(p.split())] == p.split())
        n, places, first, last = licenses.scan(text)[:4]
        assert (n, places, first, last) == (len(tokens), len(starts), min(starts, default=None), max(starts, default=None))
    assert licenses.scan("SPDX-License-Identifier: GPL-2.0 OR MIT")[5:7] == ("gpl,mit", True)


# the words "cc by" are a notice phrase of their own, also within longer identifiers
@pytest.mark.parametrize("identifier, labels, allowed", [
    ("CC-BY-4.0", "cc-by", True), ("CC-BY-NC-ND-4.0", "cc-by,cc-by-nc-nd-4.0", False), ("CC-BY-SA-4.0", "cc-by,cc-by-sa-4.0", False),
    ("GPL-3.0-or-later", "gpl", False), ("Apache-2.0.", "apache", True), ("MIT", "mit", True), ("MITRE-1", "mitre-1", False)])
def test_licences_are_known_by_their_whole_name(identifier, labels, allowed):
    assert licenses.scan(f"# SPDX-License-Identifier: {identifier}\ncode: (mit")[5:7] == (labels, allowed)


def test_words_share_the_encodings_of_their_pieces():
    own = bpe.WordBpe(WORD_BPE)
    assert own.digest("Lorry lorry") == own.digest("lorry\nLORRY")
    assert own._words["Lorry"] is own._words["lorry"] is own._pieces["lorry"]  # held once, however the word is written
    assert own._words["lorry's"][0] == own._pieces["lorry"][0] + own._pieces["'s"][0]
    assert own.digest("") == own.digest(" \n\t") == (0, EMPTY_SHA256, EMPTY_SHA256)


def test_encoding_equals_the_tokenizers_library(spark):
    library = Tokenizer.from_file(WORD_BPE)
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdehinorst'sdm lv019-_=ΣßİéÈ́\x1c\n\t€字🙂") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["x<|endoftext|>y <|startoftext|>", "", "ab" * 3000, "\U000105c0Ƛ new letters"]
    own = bpe.load(WORD_BPE)
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text) == want.ids
        assert own.decode(want.ids) == library.decode(want.ids, skip_special_tokens=False)
    encoded = bpe.encode(table(spark, texts[:50]), WORD_BPE)
    assert [r.text for r in bpe.decode(encoded, WORD_BPE).orderBy("doc_id").collect()] == [own.decode(own.encode(t)) for t in texts[:50]]


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_is_a_distribution_and_prefers_its_language(spark, scratch_dir, order):
    texts = invented(8, 400, words=80)
    model = ngrams.train(table(spark, texts), f"{scratch_dir}/model", order)
    words = sorted({w for t in texts for w in t.split()})
    ids = ngrams._WordIds(model.numbers)
    every = np.array([*(ids[w.encode()] for w in words), ngrams.END, 999 << 40], np.uint64)
    for before in (ngrams.START, int(every[0]), int(every[5]), 12345):
        for first in (ngrams.START, int(every[3])):
            context = [np.full(len(every), w, np.uint64) for w in (first, before)]
            stats = lambda words: [ngrams._stats(model, words[-length:]) for length in range(1, order + 1)]
            log_p = ngrams.score_tokens(model, stats([*context[3 - order:], every]), stats(context[3 - order:])[:order - 1])
            assert (10**log_p).sum() == pytest.approx(1)
    assert model.tokens == sum(len(t.split()) + 1 for t in texts) and model.words == len(words) + 1
    known, new = (ngrams.score(table(spark, t), model).agg(F.avg("perplexity")).first()[0] for t in (texts[:50], invented(9, 50)))
    assert known < new


def test_language_model_sees_two_words_back(spark, scratch_dir):
    model = ngrams.train(table(spark, ["a x p", "b x q"] * 20), f"{scratch_dir}/model")
    seen, swapped = (r.score for r in ngrams.score(table(spark, ["a x p", "a x q"]), model).orderBy("doc_id").collect())
    assert seen > swapped + 0.1


def test_followers_of_a_frequent_word_are_spread_over_shards(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ngrams, "_BYTES_PER_SHARD", 10_000)
    model = ngrams.train(table(spark, [" ".join(f"the w{i}x{j}" for j in range(100)) for i in range(95)]), f"{scratch_dir}/model")
    sizes = [len(np.load(p)) for p in glob.glob(f"{model.folder}/{model.order}-*-rest.npy")]
    assert len(sizes) == model.shards >= 10 and max(sizes) < 1.2 * np.mean(sizes)


def test_only_toxic_documents_go(spark):
    # made up for the test: a word that only toxic documents hold
    rows = [(i, ("blargface you. " if i % 5 == 1 else "") + t, "kept") for i, t in enumerate(invented(4, 200, most=60))]
    docs = spark.createDataFrame([*rows, (900, None, "kept"), (901, "", "kept")], "doc_id bigint, text string, score string")
    model = toxicity.train_on_labels(docs, spark.createDataFrame([(i, 1, int(i % 5 == 1)) for i in range(200)], LABELS))
    kept = toxicity.keep_harmless(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(200) if i % 5 != 1} | {900, 901}


def test_decoded_text_comes_with_the_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, ["Some Words, here", "", "é 字"])
    both = bpe.encode_and_decode(docs, path)
    assert both.select("doc_id", "ids").exceptAll(bpe.encode(docs, path)).isEmpty()
    assert both.select("doc_id", "text").exceptAll(bpe.decode(bpe.encode(docs, path), path)).isEmpty()


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(6)
    clean = invented(11, 1200)
    toxic = [rng.random() < 0.2 for _ in clean]
    texts = [t + ". " + ("you utter blargface now. " if bad else "") + t[:40] for t, bad in zip(clean, toxic)]
    docs = table(spark, texts)
    model = toxicity.train_on_labels(docs, spark.createDataFrame([(i, 1, int(b)) for i, b in enumerate(toxic)], LABELS))
    rows = toxicity.score(docs, model).where(toxicity.is_held_out()).collect()
    assert len(rows) > 100 and all((r.score >= 0.5) == toxic[r.doc_id] for r in rows)
    assert all("blargface" in texts[r.doc_id][r.worst_start : r.worst_end] for r in rows if toxic[r.doc_id])


def test_repeats_match_all_windows(spark):
    rng = random.Random(7)
    texts = invented(12, 150)
    for _ in range(150):  # copy passages of any length, some of exactly 50 bytes, into other texts
        source, at = rng.choice(texts), rng.randint(0, 100)
        target = rng.randrange(len(texts))
        texts[target] = texts[target][:60] + source[at : at + rng.choice([49, 50, 51, 80, 300])] + texts[target][60:]
    texts += ["é字" * 60, "x" + "é字" * 40, "ab" * 200, "ab" * 100 + "c", texts[0], ""]
    first = {}
    for i, t in enumerate(texts):
        for q in range(len(raw := t.encode()) - 49):
            first.setdefault(raw[q : q + 50], i)
    for r in repeats.remove_repeats(table(spark, texts)).collect():
        raw = texts[r.doc_id].encode()
        gone = bytearray(len(raw))
        for q in range(len(raw) - 49):
            if first[raw[q : q + 50]] < r.doc_id:
                gone[q : q + 50] = b"\1" * 50
        assert r.kept == bytes(x for x, g in zip(raw, gone) if not g)
        assert (r.n_removed, r.n_spans) == (sum(gone), len([s for s in bytes(gone).split(b"\0") if s]))


def plain_language_model(texts):
    """Interpolated modified Kneser-Ney of order 3 in plain Python: a function from a text to its log10 probability."""
    def grams(text):
        words = ["<s>", "<s>", *text.lower().split(), "</s>"]
        return list(zip(words, words[1:], words[2:]))

    counts = [None, None, Counter(g for t in texts for g in grams(t))]
    for shorter in (1, 0):
        counts[shorter] = Counter(g[1:] for g in counts[shorter + 1])
    off = [ngrams.discounts([sum(c == k for c in level.values()) for k in (1, 2, 3, 4)]) for level in counts]
    follow = [defaultdict(list) for _ in counts]
    for level, after in zip(counts, follow):
        for g, c in level.items():
            after[g[:-1]].append(c)

    def p(gram):
        level = len(gram) - 1
        less = p(gram[1:]) if level else 1 / (len(counts[0]) + 1)
        known = follow[level][gram[:-1]]
        if not known:
            return less
        c = counts[level][gram]
        return (c - off[level][min(c, 3)] + sum(off[level][min(k, 3)] for k in known) * less) / sum(known)

    return lambda text: sum(math.log10(p(g)) for g in grams(text))


def test_language_model_equals_a_plain_one(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ngrams, "_BYTES_PER_SHARD", 5000)
    monkeypatch.setattr(ngrams, "_NUMBERED", 20)
    texts = [*invented(21, 200, words=60), "", "only words of its own", "a " * 700]
    asked = [*texts[::20], *invented(22, 20, words=70), "", "a a a"]
    plain = plain_language_model(texts)
    model = ngrams.train(table(spark, texts), f"{scratch_dir}/model")
    words = Counter(w for t in texts for w in [*t.split(), "</s>"])
    for row in ngrams.score(table(spark, asked), model).collect():
        tokens = [*asked[row.doc_id].split(), "</s>"]
        assert row.n_tokens == len(tokens) and row.n_known == sum(w in words for w in tokens)
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens))
        assert row.score == pytest.approx(plain(asked[row.doc_id]))


def test_a_missing_model_file_is_an_error(spark, scratch_dir):
    model = ngrams.train(table(spark, ["a b c", "a b d"]), f"{scratch_dir}/model")
    elsewhere = dataclasses.replace(model, folder=f"{scratch_dir}/not-mounted")
    with pytest.raises(Exception, match="FileNotFoundError"):
        ngrams.score(table(spark, ["a b c"]), elsewhere).collect()


def test_toxicity_fit_holds_the_features_of_one_document_at_a_time(monkeypatch):
    kinds, whole = [], toxicity.telling_features
    monkeypatch.setattr(toxicity, "telling_features", lambda held, *rest: kinds.append(iter(held) is held) or whole(held, *rest))
    # made up for the test
    model = toxicity.fit(["you are a grumbler. good day"] * 5 + ["the weather is good today"] * 45, [1] * 5 + [0] * 45)
    assert kinds == [True] and model["grumbler"] > 0
