"""Find benchmark items in training text: BM25 retrieval with block-max pruning, then an overlap check.

The items form a small inverted index, long ones in parts that fit into a passage. Every passage of
every document is a query against it. Weights are scaled so that a part's own text scores 1, and all
parts above a threshold are retrieved. A passage is scored in three steps, each only where the bound before it allows a
hit: the sum of its terms' largest weights, the same sum per block of items, and the real
scores. The whole items of retrieved parts are then compared with the document word for word.

The index is broadcast in parts of bounded size, and each part is matched with all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch.llm.text_arrays import flat_bytes, prefix_hashes, ragged_positions, slices, span_hashes, words
from metricwatch.session import ship_package

STEP_WORDS = 64  # a passage is two steps long, and passages overlap by one
LEAST_SCORE = 0.5
LEAST_OVERLAP = 0.75
SHINGLE_WORDS = 5
BLOCK_PARTS = 16
PART_BYTES = 8 << 20
K1, B = 1.2, 0.75
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("overlap", T.DoubleType())]))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = flat_bytes(texts)
    starts, ends, first = words(raw, offsets)
    return span_hashes(prefix_hashes(raw, lower=True), starts, ends), first


def shingles(hashes: np.ndarray) -> set[bytes]:
    """Every run of five words, or the whole text if it is shorter."""
    data, n = hashes.tobytes(), 8 * SHINGLE_WORDS
    return {data[i : i + n] for i in range(0, max(len(data) - n, 0) + 1, 8)} if data else set()


@dataclass
class Index:
    """Postings of item parts sorted by term, with each term's largest weight over all parts and per block of parts."""

    item_ids: list
    questions: list
    answers: list
    item_of: np.ndarray  # the item that each part belongs to
    terms: np.ndarray
    most: np.ndarray
    first: np.ndarray
    part: np.ndarray
    weight: np.ndarray
    block_first: np.ndarray
    block: np.ndarray
    block_most: np.ndarray


def build_index(items: pa.Table) -> Index | None:
    """Index of items with ``item_id, question, answer``; items without words are left out."""
    items = items.combine_chunks()
    column = lambda name: items.column(name).combine_chunks() if isinstance(items.column(name), pa.ChunkedArray) else items.column(name)
    (q, q_at), (a, a_at) = _word_hashes(column("question")), _word_hashes(column("answer"))
    ids, questions, answers, item_of, parts = [], [], [], [], []
    for i, item_id in enumerate(items.column("item_id").to_pylist()):
        question, answer = q[q_at[i] : q_at[i + 1]], a[a_at[i] : a_at[i + 1]]
        if len(question) + len(answer):
            ids.append(item_id)
            questions.append(np.concatenate([question, answer]))
            answers.append(set(answer.tolist()))
            parts += np.array_split(questions[-1], math.ceil(len(questions[-1]) / STEP_WORDS))
            item_of += [len(ids) - 1] * (len(parts) - len(item_of))
    if not ids:
        return None
    counts = [np.unique(x, return_counts=True) for x in parts]
    term = np.concatenate([t for t, _ in counts])
    times = np.concatenate([n for _, n in counts]).astype(float)
    part = np.repeat(np.arange(len(parts)), [len(t) for t, _ in counts])
    terms, which, shared = np.unique(term, return_inverse=True, return_counts=True)
    rarity = np.log(1 + (len(parts) - shared + 0.5) / (shared + 0.5))[which]
    sizes = np.array([len(x) for x in parts], dtype=float)
    weight = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[part] / sizes.mean()))
    weight /= np.bincount(part, weight)[part]
    order = np.lexsort((part, which))
    which, part, weight = which[order], part[order], weight[order]
    blocks, at = np.unique(which * (len(parts) // BLOCK_PARTS + 1) + part // BLOCK_PARTS, return_index=True)
    bounds = np.arange(len(terms) + 1)
    first = np.searchsorted(which, bounds)
    return Index(
        ids, questions, answers, np.array(item_of), terms, np.maximum.reduceat(weight, first[:-1]), first, part, weight,
        np.searchsorted(which[at], bounds), part[at] // BLOCK_PARTS, np.maximum.reduceat(weight, at),
    )


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[at], np.add.reduceat(values[order], at) if len(at) else np.zeros(0)


def retrieve(index: Index, hashes: np.ndarray, first: np.ndarray, least: float = LEAST_SCORE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start word, item part and score of every passage and part that score ``least`` or more.

    ``first`` gives each text's first word; a passage never crosses texts.
    """
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[term] == hashes)
    text = np.searchsorted(first, known, side="right") - 1
    steps = np.concatenate([[0], np.cumsum(np.diff(first) // STEP_WORDS + 2)])
    step = steps[text] + 1 + (known - first[text]) // STEP_WORDS
    n = len(index.terms)
    pairs = _distinct(step * n + term[known])
    step, term = pairs // n, pairs % n
    bound = np.bincount(step, index.most[term], steps[-1] + 2)
    hopeful = bound[:-1] + bound[1:] >= least  # a passage holds its own step and the next
    pairs = _distinct(np.concatenate([pairs[hopeful[step]], pairs[hopeful[step - 1]] - n]))
    passage, term = pairs // n, pairs % n

    def narrow(keep: np.ndarray) -> None:
        nonlocal passage, term
        passage, term = passage[keep], term[keep]

    bound = np.bincount(passage, index.most[term], steps[-1] + 1)
    narrow(bound[passage] >= least)
    n_blocks = len(index.item_of) // BLOCK_PARTS + 1
    sizes = np.diff(index.block_first)[term]
    at = ragged_positions(index.block_first[term], sizes)
    open_blocks, bound = _sum_by(np.repeat(passage, sizes) * n_blocks + index.block[at], index.block_most[at])
    open_blocks = open_blocks[bound >= least - 1e-9]
    narrow(np.isin(passage, open_blocks // n_blocks))
    sizes = np.diff(index.first)[term]
    at = ragged_positions(index.first[term], sizes)
    passage, part = np.repeat(passage, sizes), index.part[at]
    inside = np.isin(passage * n_blocks + part // BLOCK_PARTS, open_blocks)
    hits, score = _sum_by(passage[inside] * len(index.item_of) + part[inside], index.weight[at][inside])
    hits, score = hits[score >= least - 1e-9], score[score >= least - 1e-9]
    passage, part = hits // len(index.item_of), hits % len(index.item_of)
    text = np.searchsorted(steps, passage, side="right") - 1
    return first[text] + np.maximum(passage - steps[text] - 1, 0) * STEP_WORDS, part, score


def find_leaks(index: Index, texts: pa.Array) -> list[list[dict]]:
    """The items that each text holds, with their best score and overlap."""
    hashes, first = _word_hashes(texts)
    found: list[dict] = [{} for _ in range(len(texts))]
    if len(hashes):
        for start, part, score in zip(*(x.tolist() for x in retrieve(index, hashes, first))):
            item = int(index.item_of[part])
            text = int(np.searchsorted(first, start, side="right")) - 1
            asked = index.questions[item]
            near = hashes[max(first[text], start - len(asked)) : min(first[text + 1], start + 2 * STEP_WORDS + len(asked))]
            wanted = shingles(asked)
            overlap = len(wanted & shingles(near)) / len(wanted) if len(asked) >= SHINGLE_WORDS else float(asked.tobytes() in near.tobytes())
            answer = index.answers[item]
            answered = len(answer & set(near.tolist())) >= LEAST_OVERLAP * len(answer)
            if overlap >= LEAST_OVERLAP and answered:
                best = found[text].get(item, (0.0, 0.0))
                found[text][item] = max(best, (score, overlap))
    return [[{"item_id": index.item_ids[i], "score": s, "overlap": o} for i, (s, o) in sorted(x.items())] for x in found]


def with_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``leaks``: the benchmark items found in ``text``, with score and overlap.

    ``items`` holds ``item_id, question, answer``. A null text, or an empty item table, has no
    leaks. Repeated items are reported each; a column named ``leaks`` is replaced.
    """
    ship_package(documents.sparkSession)
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES)
    out = documents.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("question", "answer"), F.lit(parts)) == part)
        index = documents.sparkSession.sparkContext.broadcast(build_index(own.toArrow()))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch):
                    leaks = rows.column("leaks").to_pylist()
                    if index.value is not None:
                        leaks = [a + b for a, b in zip(leaks, find_leaks(index.value, rows.column("text")))]
                    at = rows.schema.get_field_index("leaks")
                    yield rows.set_column(at, rows.schema.field(at), pa.array(leaks, rows.schema.field(at).type))

        out = out.mapInArrow(run, out.schema)
    return out


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items with their last sentence as the answer and the rest as the question."""
    text = F.coalesce("text", F.lit(""))
    answer = F.regexp_extract(text, r"(?s)([^.?!]*[.?!]?)\s*$", 1)
    return (
        spark.read.parquet(f"{data_dir}/benchmark.parquet")
        .select(F.col("item_id").cast("long").alias("item_id"), text.alias("text"), answer.alias("answer"))
        .select("item_id", F.expr("substring(text, 1, length(text) - length(answer))").alias("question"), "answer")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_leaks(documents, benchmark_items(spark, data_dir)).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.score", "leak.overlap")
