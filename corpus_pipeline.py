"""From raw documents to packed training sequences, in stages that each work on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import decontamination, near_duplicates, packing, quality_rules, secrets
from metricwatch.session import stage

_ROW = "_document"


def _kept_whole(documents: DataFrame, *columns: str) -> DataFrame:
    """The columns a stage works on, beside the whole row: no column of the row can clash with the stage's own."""
    return documents.select(F.struct("*").alias(_ROW), *columns)


def drop_low_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept. The verdict depends on the text alone, so equal texts share it."""
    key = F.struct(F.xxhash64(F.coalesce("text", F.lit(""))), F.coalesce(F.length("text"), F.lit(0)))
    measured = stage(quality_rules.text_measures(documents.select("text", key.alias("key"))).drop("text"))
    rejected = quality_rules.judge(measured).filter(~F.col("kept")).select("key").distinct()
    return _kept_whole(documents, key.alias("key")).join(rejected, "key", "left_anti").select(f"{_ROW}.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, and every document without a group.

    Rows that repeat an id and its text are one document, of which one row stays; rows without an id stay.
    """
    key = ["doc_id", "text_key"]
    groups = stage(near_duplicates.similarity_components(documents).select(*key, "kept"))
    rows = _kept_whole(documents, "doc_id", near_duplicates.text_key().alias("text_key"))
    kept = rows.join(groups.filter(~F.col("kept")).select(*key), key, "left_anti")
    repeated = stage(groups.filter("doc_id is not null").groupBy(*key).count().filter("count > 1").select(*key))
    if not repeated.isEmpty():
        again = kept.join(repeated, key, "left_semi").dropDuplicates(key)
        kept = kept.join(repeated, key, "left_anti").unionByName(again)
    return kept.select(f"{_ROW}.*")


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.with_leaks(_kept_whole(documents, "text"), decontamination.benchmark_items(spark, data_dir))
    return found.filter(F.size("leaks") == 0).select(f"{_ROW}.*")


def redact_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live-looking secrets replaced by a marker and ``n_chars`` counted anew."""
    found = secrets.find_candidates(_kept_whole(documents, "text", "doc_id", "source"))
    clean = secrets.scan(found).select(_ROW, secrets.redact(F.col("text"), F.col("live")).alias("text"), (F.size("live") > 0).alias("changed"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text").cast("long")).otherwise(F.col(f"{_ROW}.n_chars"))}
    return clean.select(*[new.get(c, F.col(f"{_ROW}.`{c}`")).alias(c) for c in documents.columns])


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, cut into pieces and placed in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(documents, tokenizer), packing.group_count(documents))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is written and read back."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, step in STAGES:
        documents = stage(step(spark, documents, data_dir))
    return documents
