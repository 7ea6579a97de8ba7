"""Ready-made jobs over a folder of Parquet tables: (spark, data_dir) -> DataFrame.

Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (decontaminate, language, licenses, main_text, near_dup, neighbours, packing, quality, token_counts,
                           token_files, warc)
from starforge.session import read_table, scratch_path

MIN_QUALITY = 0.3


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, from 0: by checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and labels of licences in every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def quality_network(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.ByteNetwork:
    """A quality network learned from the labels outside fold 0 of 5."""
    labels = read_table(spark, data_dir, "labels").where(fold(5) != 0)
    return quality.learn_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; documents of fold 0 of 5 are held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality_network(spark, docs, data_dir)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token-id files and describes what reads back."""
    folder = scratch_path(spark, "token-ids")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), limit=512)


def known_languages(docs: DataFrame) -> dict[str, bytes]:
    """Language samples from the documents outside fold 2 of 4."""
    return language.learn_languages(docs.where(fold(4) != 2).select("text", "lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; documents of fold 2 of 4 are held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    return language.identify_languages(docs, known_languages(docs)).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dup.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, whole or edited."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and describes the records that read back."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))
