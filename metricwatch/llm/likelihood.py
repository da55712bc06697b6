"""Language-model scores of documents: a subword lattice model and a plain word unigram model side by side.

The lattice model sums over all segmentations of a text into vocabulary pieces
(``metricwatch.llm.lattice``); its piece probabilities are learned from the word counts of the
training documents, starting from the vocabulary's own scores.

The word model needs each word's exact count. Words that make up at least a fixed share of the
training text are few by construction, so their counts are sent to all tasks. The others are
looked up by a join, which therefore has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.lattice import default_vocabulary, learn, word_counts
from metricwatch.llm.text_arrays import flat_bytes, prefix_hashes, slices, span_hashes
from metricwatch.session import ship_package, stage

FREQUENT_WORDS = 200_000  # at most so many words reach one part in so many of the training text
LN10 = math.log(10)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = flat_bytes(batch.column("word"))
        hashes = span_hashes(prefix_hashes(raw), offsets[:-1], offsets[1:])
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("n")], ["word", "n"])


def score_documents(documents: DataFrame, training: Column, vocabulary: str) -> DataFrame:
    """Add token counts and log10 probabilities to rows with a ``text``, learning from rows where ``training`` holds.

    Adds ``n_tokens, n_known, train_tokens, base_score, score``. Every text ends with an end
    token; a null or empty text is that token alone. ``text`` is dropped, the other columns
    stay (those with one of the new names are replaced).
    """
    spark = documents.sparkSession
    ship_package(spark)
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    train = documents.filter(training)
    counts = stage(word_counts(train.select("text", F.lit(None).cast("string").alias("lang"))))
    n_ends = train.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = n_words + n_ends, n_distinct + (n_ends > 0)
    norm = math.log10(total + 0.5 * (distinct + 1))
    _, lattice = learn(counts, vocabulary)
    end_chance = (n_ends + 0.5) / (total + 1)

    table = counts.select("word", "n").mapInArrow(_hashed, "word long, n long")
    frequent = table.filter(F.col("n") * FREQUENT_WORDS >= n_words).toArrow()
    order = np.argsort(words := frequent.column("word").to_numpy().view(np.uint64))
    model = spark.sparkContext.broadcast((lattice, words[order], frequent.column("n").to_numpy()[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, common, common_n = model.value
        for batch in batches:
            for part in slices(batch, max_bytes=3 << 20):
                found, which, first, scores = lattice.text_words(part.column("text"))
                seen = np.zeros(len(found), dtype=np.int64)
                if len(common) and len(found):
                    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                    seen = np.where(common[at] == found, common_n[at], 0)
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[which])])[first])
                rare = np.flatnonzero(seen[which] == 0)
                row = np.searchsorted(first, rare, side="right") - 1
                bounds = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                n = np.diff(first)
                kept = part.select([c for c in part.schema.names if c != "text"])
                columns = {
                    "n_tokens": pa.array(n + 1),
                    "n_known": pa.array(sums((seen > 0).astype(np.int64)) + int(n_ends > 0)),
                    "base_score": pa.array(sums(np.where(seen > 0, np.log10(seen + 0.5), 0.0)) + math.log10(n_ends + 0.5) - norm * (n + 1)),
                    "score": pa.array((sums(scores[:, 0]) + n * math.log1p(-end_chance) + math.log(end_chance)) / LN10),
                    "_rare": pa.ListArray.from_arrays(pa.array(bounds), pa.array(found[which[rare]].view(np.int64))),
                }
                yield pa.RecordBatch.from_arrays([*kept.columns, *columns.values()], [*kept.schema.names, *columns])

    rest = [c for c in documents.columns if c not in (*new, "text", "_row", "_rare")]
    rows = documents.select(*rest, "text").withColumn("_row", F.monotonically_increasing_id())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    scored = stage(rows.mapInArrow(run, f"{schema}, n_tokens long, n_known long, base_score double, score double, _rare array<long>"))
    rare = scored.select("_row", F.explode("_rare").alias("word")).groupBy("_row", "word").agg(F.count(F.lit(1)).alias("times"))
    looked_up = rare.join(table.filter(F.col("n") * FREQUENT_WORDS < n_words), "word").groupBy("_row").agg(
        F.sum("times").alias("_known"), F.sum(F.col("times") * (F.log10(F.col("n") + 0.5) - math.log10(0.5))).alias("_gain")
    )
    unknown = F.size("_rare") * F.lit(math.log10(0.5))
    return scored.join(looked_up, "_row", "left").select(
        *rest,
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + unknown + F.coalesce("_gain", F.lit(0.0))).alias("base_score"),
        "score",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' scores of every document; a fifth of the documents is never learned from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(documents.withColumn("held_out", held_out), ~F.col("held_out"), default_vocabulary())
