"""A text corpus prepared for training a language model, stage by stage.

Toxic documents and near-duplicates go, secrets are masked, the sources are interleaved to
their weights, and the texts are encoded. Each stage takes the documents that the one before
it wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import mixing, near_duplicates, secrets, sentencepiece, toxicity
from halfstar.llm.common import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the folder's labels does not find toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with keys and passwords masked."""
    return secrets.mask_secrets(docs, secrets.fit_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that keeps every source at its weight."""
    return mixing.in_mixed_order(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece ids in the order of the mix, with their ``position`` in it.

    Files are not read back in the order in which they were written, so the order is worked out
    anew from the documents. Sorting by ``position`` restores it wherever the result is stored.
    """
    pieces = sentencepiece.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece.MODEL))
    return sentencepiece.encode_texts(mix_sources(spark, docs, sf_dir), pieces).withColumn("position", F.monotonically_increasing_id())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    What each stage but the last returns is written to the session's shared checkpoint folder
    and read again, so that a lost executor costs no finished stage.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
