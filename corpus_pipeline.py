"""Prepare a training corpus in stages, each working on what the one before kept.

Toxic documents go first, then all but one document of each near-duplicate
group. Personal data is masked, sources are mixed to their target weights, and
the result is encoded as BPE tokens. ``run`` writes every stage's documents as
a Parquet table in the shared checkpoint folder and reads them back for the
next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from framebox.llm import bpe, mixing, personal_data, simhash, toxicity
from framebox.session import work_dir
from framebox.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that a model learned from ``labels`` scores below one half."""
    model = toxicity.train_on_labels(docs, spark.read.parquet(table_path(root, "labels")))
    return toxicity.keep_harmless(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by SimHash."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace addresses, numbers, keys and identifiers learned from their context by their kind."""
    return personal_data.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents until each source has its target share of words."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every document with the tokenizer in TOKENIZER_DIR, and decode the tokens to the text that a model sees."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``root`` and return the token table."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
