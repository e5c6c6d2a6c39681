"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents the stage before it kept and
returns the next ones; the last returns the pieces of the packed sequences. ``run`` writes every
stage's result to the shared checkpoint folder and reads it back, so a lost executor costs no
more than the stage at hand. Null texts count as empty ones, repeated rows as copies, other columns are
kept up to the last stage, and without documents there are no sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import keep_rows
from ledgerspark.llm.exact_dedup import exact_duplicates
from ledgerspark.llm.mixing import mix_sources, take_mix
from ledgerspark.llm.near_dedup import near_duplicates
from ledgerspark.llm.packing import pack
from ledgerspark.llm.quality import score_quality, train_quality
from ledgerspark.llm.queries import held_out, table, tokenizer_path
from ledgerspark.session import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject: all of
    them where labels of both kinds to learn from are missing."""
    model = train_quality(docs, table(spark, sf_dir, "labels").where(~held_out(4)))
    if model.layers is None:
        return docs
    return keep_rows(docs, score_quality(docs, model).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set with equal texts."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_rows(docs, near_duplicates(docs).where("row_id = first_row"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, kept, cut or left out so that sources reach their target weights."""
    return take_mix(docs, mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns what the last one does."""
    folder = job_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
