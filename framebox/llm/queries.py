"""Corpus jobs over a folder of tables: each function takes ``(spark, root)`` and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framebox.llm import bpe, licenses, mixing, ngrams, personal_data, quality, repeats, secret_scan, simhash, token_alignment, toxicity, vector_links
from framebox.session import work_dir
from framebox.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources with weights 5, 2, 1 takes from every document."""
    return mixing.taken_words(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "slot")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Junk symptoms of every document and whether it passes rules that spare good documents of its language."""
    return quality.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and expressions in every document."""
    found = licenses.find_licenses(_table(spark, root, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document; ``tokenizer`` defaults to the word BPE in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.round_trip(_table(spark, root, "documents"), path)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out, with its most toxic sentence."""
    docs = _table(spark, root, "documents")
    model = toxicity.train_on_labels(docs, _table(spark, root, "labels"))
    return toxicity.score(docs, model).withColumn("held_out", toxicity.is_held_out()).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)).select(
        "doc_id", "held_out", "score", "predicted", "worst_start", "worst_end", "worst_score")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of all embedding vectors."""
    return vector_links.near_duplicate_groups(_table(spark, root, "embeddings"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, all spans, and a digest of the ones with a fixed format."""
    return personal_data.summarize(personal_data.find(_table(spark, root, "documents")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under a model of six sevenths of them, chosen by a checksum of doc_id."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = ngrams.train(docs.where(~held_out), work_dir(spark, "ngrams"))
    return ngrams.score(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("bigint")})


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats 50 bytes of an earlier one, and a digest of the rest."""
    cut = repeats.remove_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys or tokens: counts by known form, a digest of these, and all spans."""
    return secret_scan.summarize(secret_scan.find_secrets(_table(spark, root, "documents")))


def token_alignment_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document; ``tokenizers`` is their folder, by default TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align(_table(spark, root, "documents"), *paths)
