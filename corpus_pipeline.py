"""Turns raw documents into packed training sequences, stage by stage.

Every stage reads what the one before it wrote, so a failed run can go on from the last
finished stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import decontaminate, language, near_dup, packing, quality, queries
from starforge.session import read_table, scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or whose language stays unclear."""
    return docs.where(~language.language_of(docs["text"], queries.known_languages(docs))["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality network takes for junk."""
    network = queries.quality_network(spark, docs, sf_dir)
    return docs.where(quality.quality_of(docs["text"], network) >= queries.MIN_QUALITY)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row in ``_row``, as ids may be null or repeated.
    The rows are written once, so that they keep their keys."""
    path = scratch_path(spark, "keyed")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates: that with the smallest id, if any has one."""
    rows = with_row_keys(spark, docs)
    classes = near_dup.near_duplicates(rows, id_col="_row").withColumnRenamed("doc_id", "_row")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(classes, "_row").groupBy("class_id").agg(smallest.alias("first")).select("first._row")
    repeats = classes.select("_row").join(kept, "_row", "left_anti")
    return rows.join(repeats, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = with_row_keys(spark, docs)
    leaks = decontaminate.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), id_col="_row")
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
