"""Unigram piece models over a fixed public vocabulary: a word's probability sums over all its segmentations.

Pieces never cross words (each word starts with the vocabulary's word mark), so a text's log
probability is a sum over words, and each distinct word is computed once. The recursion runs
in log space over all distinct words of a batch at the same time. Any byte can also stand
alone at a small probability, so every text has a finite score.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.text_arrays import flat_bytes, prefix_hashes, ragged_positions, slices, span_hashes, words

MARK = "▁".encode()
STRAY = 1e-4  # share of probability kept for single bytes
_CACHED_WORDS = 800_000
_SCORED_BYTES = 1 << 18  # about so many bytes of words are scored together
#: Scores of words under the model in use, kept by each Python worker; a worker serves many tasks.
_cache: dict[str, dict[int, list[float]]] = {}


def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a sentencepiece model and weights from their scores (merge ranks), as a start for learning."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i).encode() for i in usable]
    scores = np.array([model.get_score(i) for i in usable])
    rank = np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
    return pieces, 1.0 / (rank + 10.0)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Paths(NamedTuple):
    """Pieces found in words, by the distance of their last byte from the start of its part."""

    before: np.ndarray
    last: np.ndarray
    piece: np.ndarray
    bounds: np.ndarray
    total: np.ndarray
    closes: np.ndarray  # whether a part ends with the byte


class Lattice:
    """Log probabilities (natural) of words under one or more piece distributions, one per column of ``weights``."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        hashes = span_hashes(prefix_hashes(data), ends - sizes, ends)
        self.lengths = np.unique(sizes).tolist()
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.likely = np.zeros(1 << 20, dtype=bool)  # by the hash's first 20 bits: most byte ranges are no piece
        self.likely[hashes >> np.uint64(44)] = True
        logp = np.log(weights / weights.sum(axis=0) * (1 - STRAY)).reshape(len(pieces), -1)
        self.logp = np.vstack([logp, np.full((1, logp.shape[1]), np.log(STRAY / 256))])  # the last row is any single byte
        self.name = uuid.uuid4().hex

    def _found(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, last byte and number of every piece in the words, and of every single byte."""
        prefix = prefix_hashes(data)
        at = np.arange(len(data))
        left = np.repeat(ends, ends - starts) - at
        begin, last, piece = [at], [at], [np.full(len(data), len(self.logp) - 1)]
        for n in self.lengths:
            at = at[left[at] >= n]
            hashes = span_hashes(prefix, at, at + n)
            likely = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[likely]
            begin.append(at[likely[hit]])
            last.append(begin[-1] + n - 1)
            piece.append(self.order[place[hit]])
        return np.concatenate(begin), np.concatenate(last), np.concatenate(piece)

    def _forward(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> _Paths:
        """Sum over all segmentations, for all words at once.

        Where no piece spans the gap between two bytes, every segmentation has a cut. The parts
        on both sides are then independent, and their log probabilities add up.
        """
        n = len(data)
        begin, last, piece = self._found(data, starts, ends)
        spanning = np.cumsum(np.bincount(begin + 1, minlength=n + 1) - np.bincount(last + 1, minlength=n + 1))[:n]
        first = np.maximum.accumulate(np.where(spanning == 0, np.arange(n), 0))
        step = np.arange(n) - first
        order = np.argsort(step[last] * n + last)
        begin, last, piece = begin[order], last[order], piece[order]
        before = np.where(begin == first[begin], n, begin - 1)
        groups = np.flatnonzero(np.diff(last, prepend=-1))  # pieces with the same last byte
        bounds = np.concatenate([[0], np.cumsum(np.bincount(step))])
        edges = np.append(groups, len(last))
        total = np.zeros((n + 1, self.logp.shape[1]))  # up to and with each byte, from its part's start; then the start itself
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = slice(edges[a], edges[b])
            at = groups[a:b] - edges[a]
            each = total[before[own]] + self.logp[piece[own]]
            most = np.maximum.reduceat(each, at)
            each -= np.repeat(most, np.diff(edges[a : b + 1]), axis=0)
            total[last[groups[a:b]]] = most + np.log(np.add.reduceat(np.exp(each), at))
        return _Paths(before, last, piece, edges[bounds], total, np.append(spanning[1:] == 0, True))

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word, given as byte ranges that follow each other without gaps."""
        if not len(starts):
            return np.zeros((0, self.logp.shape[1]))
        paths = self._forward(data, starts, ends)
        return np.add.reduceat(np.where(paths.closes[:, None], paths.total[:-1], 0.0), starts)

    def expected(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece over words that stand ``counts`` times (first distribution)."""
        if not len(starts):
            return np.zeros(len(self.logp) - 1)
        before, last, piece, bounds, total, closes = self._forward(data, starts, ends)
        used = np.exp(total[before, 0] + self.logp[piece, 0] - total[last, 0])
        cuts = np.append(np.where(closes, np.repeat(counts, ends - starts), 0.0), 0.0)  # expected cuts after each byte
        for a, b in zip(bounds[-2::-1].tolist(), bounds[:0:-1].tolist()):
            used[a:b] *= cuts[last[a:b]]
            np.add.at(cuts, before[a:b], used[a:b])
        return np.bincount(piece, used, len(self.logp))[:-1]

    def text_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct word hashes, each word's place among them, each text's first word, and distinct words' scores."""
        raw, offsets = flat_bytes(texts)
        starts, ends, first = words(raw, offsets)
        hashes = span_hashes(prefix_hashes(raw, lower=True), starts, ends)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        if self.name not in _cache or len(_cache[self.name]) > _CACHED_WORDS:
            _cache.clear()
        known = _cache.setdefault(self.name, {})
        keys = distinct.tolist()
        new = [i for i, h in enumerate(keys) if h not in known]
        new = np.array(new, dtype=np.int64)
        sizes = np.cumsum(ends[at[new]] - starts[at[new]] + len(MARK))
        for part in np.split(new, np.flatnonzero(np.diff(sizes // _SCORED_BYTES)) + 1):
            known.update(zip(distinct[part].tolist(), self.score_spans(raw, starts[at[part]], ends[at[part]]).tolist()))
        scores = np.array([known[h] for h in keys]).reshape(len(keys), self.logp.shape[1])
        return distinct, which, first, scores

    def score_spans(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.score(*marked(raw, starts, ends))


def marked(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased (A-Z) copies of words with the word mark in front: bytes, starts, ends."""
    sizes = ends - starts + len(MARK)
    data = np.empty(int(sizes.sum()), dtype=np.uint8)
    begin = np.cumsum(sizes) - sizes
    for k, byte in enumerate(MARK):
        data[begin + k] = byte
    letters = raw[ragged_positions(starts, ends - starts)]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    data[ragged_positions(begin + len(MARK), ends - starts)] = letters
    return data, begin, begin + sizes


def word_counts(documents: DataFrame) -> DataFrame:
    """``lang, word, n``: how often each lower-cased word stands in the texts of each ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw, offsets = flat_bytes(part.column("text"))
                starts, ends, first = words(raw, offsets)
                langs = part.column("lang").dictionary_encode()
                lang = np.repeat(langs.indices.fill_null(-1).to_numpy(zero_copy_only=False), np.diff(first)).astype(np.uint64)
                hashes = span_hashes(prefix_hashes(raw, lower=True), starts, ends) + lang * np.uint64(0x9E3779B97F4A7C15)
                _, at, n = np.unique(hashes, return_index=True, return_counts=True)
                data, sizes = raw[ragged_positions(starts[at], ends[at] - starts[at])], ends[at] - starts[at]
                data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
                bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                word = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
                text_of = np.searchsorted(first, at, side="right") - 1
                yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(text_of)), word, pa.array(n)], ["lang", "word", "n"])

    found = documents.select("text", "lang").mapInArrow(run, "lang string, word string, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(counts: DataFrame, path: str) -> tuple[list[str | None], Lattice]:
    """Fit one piece distribution per ``lang`` by a round of expectation-maximisation from the vocabulary's own scores.

    Each task works on distinct words; only one number per language and piece reaches the driver.
    """
    pieces, weights = vocabulary(path)
    start = counts.sparkSession.sparkContext.broadcast(Lattice(pieces, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique():
                rows = batch if lang.as_py() is None else batch.filter(pa.compute.equal(langs, lang))
                raw, offsets = flat_bytes(rows.column("word"))
                used = start.value.expected(*marked(raw, offsets[:-1], offsets[1:]), rows.column("n").to_numpy())
                sums[lang.as_py()] = sums.get(lang.as_py(), 0) + used
        for lang, used in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(np.arange(len(used))), pa.array(used)], ["lang", "piece", "used"])

    found = counts.mapInArrow(run, "lang string, piece long, used double").groupBy("lang", "piece").agg(F.sum("used").alias("used")).toPandas()
    langs = sorted(found["lang"].unique(), key=lambda x: (x is None, x)) or [None]
    learned = np.repeat(0.1 * weights[:, None] / weights.sum() * len(pieces) / 10, len(langs), axis=1)
    for k, lang in enumerate(langs):
        own = found[found["lang"].isna() if lang is None else found["lang"] == lang]
        learned[own["piece"], k] += own["used"]
    return langs, Lattice(pieces, learned)
