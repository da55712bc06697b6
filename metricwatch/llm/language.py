"""Language identification by segmentation-marginalised unigrams.

Each language has its own probabilities for the pieces of one public vocabulary, learned from
labelled documents. A text is scored under every language by summing over all ways to cut its
words into those pieces, and gets the language with the highest probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.lattice import Lattice, default_vocabulary, learn, word_counts
from metricwatch.llm.text_arrays import slices
from metricwatch.session import ship_package, stage

TRAIN_PER_LANGUAGE = 1500
UNKNOWN = "und"


def fit_languages(labelled: DataFrame, vocabulary: str, per_language: int = TRAIN_PER_LANGUAGE) -> tuple[list[str], Lattice | None]:
    """Learn from about ``per_language`` distinct texts of each non-null ``lang``, chosen by their hash."""
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text")
    place = F.xxhash64("text")
    sizes = labelled.groupBy("lang").agg(F.count_distinct(place).alias("n")).select("lang", (F.lit(float(per_language)) / F.col("n")).alias("share"))
    chosen = labelled.join(F.broadcast(sizes), "lang").filter(F.pmod(place, F.lit(1_000_003)) < 1_000_003 * F.col("share")).select("lang", "text").distinct()
    counts = stage(word_counts(chosen))
    if counts.isEmpty():
        return [], None
    return learn(counts, vocabulary)


def predict_languages(documents: DataFrame, languages: list[str], lattice: Lattice | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to rows with a ``text``.

    A null text, one without letters, or any text when nothing was learned is ``und`` with score 0.
    """
    ship_package(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(lattice)
    names = np.array([*languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text = part.column("text")
                letters = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
                best, sure = np.full(len(part), len(languages)), np.zeros(len(part))
                if languages:
                    _, which, first, scores = model.value.text_words(text)
                    running = np.concatenate([np.zeros((1, len(languages))), np.cumsum(scores[which], axis=0)])
                    total = running[first[1:]] - running[first[:-1]]
                    share = np.exp(total - total.max(axis=1, keepdims=True))
                    best = np.where(letters, total.argmax(axis=1), len(languages))
                    sure = np.where(letters, 1 / share.sum(axis=1), 0.0)
                kept = part.select([n for n in part.schema.names if n != "text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names[best], pa.string()), pa.array(sure)], [*kept.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")
    return documents.mapInArrow(run, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    ship_package(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages, lattice = fit_languages(documents.filter(~held_out), default_vocabulary())
    return predict_languages(documents.select("doc_id", "text", held_out.alias("held_out")), languages, lattice)
