"""Each operator applied to a folder of tables (``documents``, ``pages``, ``labels``).

The functions take the session and the folder, run an operator with production settings over
the whole table and return one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.archives import read_archives, resolve_revisits, write_archives
from ledgerspark.llm.clustering import cluster_vectors
from ledgerspark.llm.common import stored
from ledgerspark.llm.exact_dedup import exact_duplicates
from ledgerspark.llm.fingerprints import find_within, fingerprints_under_edit
from ledgerspark.llm.language import predict_languages, train_languages
from ledgerspark.llm.mixing import mix_sources
from ledgerspark.llm.near_dedup import near_duplicates
from ledgerspark.llm.packing import pack
from ledgerspark.llm.phrases import mine_phrases
from ledgerspark.llm.quality import score_quality, train_quality
from ledgerspark.llm.repeats import remove_repeats
from ledgerspark.llm.scoring import score_texts
from ledgerspark.llm.sharding import write_shards
from ledgerspark.session import job_dir

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for the files of one run."""
    return job_dir(spark, f"{name}-{spark.sparkContext.applicationId}-{os.urandom(6).hex()}")


def held_out(parts: int) -> F.Column:
    """Whether a document is kept from training: one part in ``parts``, by checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels of those not held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train_quality(documents, labels.where(~held_out(4)))
    return score_quality(documents, model).select(
        "doc_id", held_out(4).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from those not held out."""
    documents = table(spark, folder, "documents")
    model = train_languages(documents.where(~held_out(4)))
    return predict_languages(documents, model).select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and how it holds up under an edit.

    One document in 20, by id, also asks all documents for other fingerprints within 3 bits of its
    own: ``near_found`` is their number and ``nearest`` the closest (the smallest of equally close
    ones). Both are null for documents that don't ask. However many near copies there are, that
    stays one row per document.
    """
    rows = stored(fingerprints_under_edit(table(spark, folder, "documents")).drop("row_id"))
    asks = F.coalesce(F.col("doc_id") % 20 == 0, F.lit(False))
    near = stored(find_within(rows.where(asks), rows).where("found <> fingerprint").groupBy("fingerprint")
                  .agg(F.count("found").alias("near_found"), F.min(F.struct("bits", "found")).alias("closest")))
    return rows.join(near, "fingerprint", "left").select(
        *rows.columns, F.when(asks, F.coalesce("near_found", F.lit(0))).alias("near_found"),
        F.when(asks, F.col("closest.found")).alias("nearest"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 4096 tokens, a row per piece."""
    return pack(table(spark, folder, "documents"), tokenizer_path()).drop("row_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives, each payload once, and read back: a row per record."""
    pages = table(spark, folder, "pages")
    path = fresh_dir(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return resolve_revisits(read_archives(spark, path)).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of its equals that stays."""
    return exact_duplicates(table(spark, folder, "documents")).drop("row_id")


def near_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(table(spark, folder, "documents")).drop("row_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur twice."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of those not held out."""
    documents = table(spark, folder, "documents").withColumn("held_out", held_out(7))
    return score_texts(documents, "held_out").drop("row_id")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with a checksum of the cluster's centroid."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    checksum = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("*", checksum.alias("centroid_sha256")).drop("centroid")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written in random order as eight shards with equally many rows, and read back."""
    shards = write_shards(table(spark, folder, "documents"), fresh_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(table(spark, folder, "documents"))
