"""Stretches of text that repeat with a period, such as a generator stuck in a loop.

A run is a stretch of words with a smallest period q (words q apart are equal) that no neighbouring
word extends. The search goes through Lyndon words, the words smaller than all their own endings:

1. Windows of eight words that stand in the text again nearby mark the parts in which a long
   run is possible at all. Most texts have none.
2. In these parts, positions are sorted into groups as the first phase of a grouping suffix
   sorter does it. The group in which a position ends gives the longest Lyndon word that starts
   there. This is done for the order of the words and for the reverse order.
3. Every run contains such a word, one period long, under one of the two orders. Extending it to
   the left and to the right as far as words one period apart are equal gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.text_arrays import flat_bytes, mix64, prefix_hashes, ragged_positions, running_hashes, slices, span_hashes, words
from metricwatch.session import ship_package

LEAST_WORDS = 24
LEAST_PERIODS = 3
WINDOW = 8  # a run of 24 words has at least two windows of this size for each of its words


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each position; 0 at separators (symbol 0).

    Groups are taken from the largest to the smallest. Each member passes its group's word on to the
    nearest position before it that belongs to a smaller group. Positions that receive the word
    equally often move together to a new group just above their old one.
    """
    group = list(symbols)
    size = max(symbols, default=0) + 1
    members: list[list[int]] = [[] for _ in range(size)]
    for i, s in enumerate(symbols):
        members[s].append(i)
    length = [1] * size
    lower, upper = list(range(-1, size - 1)), list(range(1, size + 1))
    upper[-1] = -1
    before = [-1] * len(symbols)
    done = bytearray(len(symbols))
    top = size - 1
    while top > 0:
        inside = [i for i in members[top] if group[i] == top]
        inside.sort()
        for i in inside:
            done[i] = 1
        received: dict[int, int] = defaultdict(int)
        for i in inside:
            p = i - 1
            while p >= 0 and done[p]:
                p = before[p]
            before[i] = p
            if p >= 0 and symbols[p]:
                received[p] += 1
        moves = defaultdict(list)
        for p, times in received.items():
            moves[times, group[p]].append(p)
        for times, old in sorted(moves, reverse=True):
            new = len(members)
            members.append(moves[times, old])
            length.append(length[old] + times * length[top])
            lower.append(old)
            upper.append(upper[old])
            lower[upper[old]] = new
            upper[old] = new
            for p in members[new]:
                group[p] = new
        top = lower[top]
    return [length[g] if s else 0 for g, s in zip(group, symbols)]


def _equal_words(running: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from a and from b on (or before them), up to ``room``."""
    found = np.zeros(len(a), dtype=np.int64)
    step = 1 << max(int(room.max(initial=0)).bit_length() - 1, 0)
    while step:
        at = np.flatnonzero(found + step <= room)
        if back:
            x, y = a[at] - found[at] - step, b[at] - found[at] - step
        else:
            x, y = a[at] + found[at], b[at] + found[at]
        same = span_hashes(running, x, x + step) == span_hashes(running, y, y + step)
        found[at[same]] += step
        step >>= 1
    return found


def runs_between(hashes: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Distinct rows ``start, length, period`` of all long runs; ``separators`` marks words that belong to no text."""
    n = len(hashes)
    order = np.unique(hashes[~separators], return_inverse=True)[1]
    symbols = np.zeros(n, dtype=np.int64)
    running = running_hashes(np.where(separators, mix64(~np.arange(n, dtype=np.uint64)), hashes))
    found = []
    for turned in (order + 1, order.max(initial=0) + 1 - order):
        symbols[~separators] = turned
        period = np.array(lyndon_lengths(symbols.tolist()), dtype=np.int64)
        at = np.flatnonzero((period > 0) & (np.arange(n) + period < n))
        period = period[at]
        right = _equal_words(running, at, at + period, n - at - period, back=False)
        left = _equal_words(running, at, at + period, at, back=True)
        length = left + period + right
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([(at - left)[long], length[long], period[long]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _candidates(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words that may be part of a long run: all their windows of eight words come again near enough."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    marked = np.zeros(len(hashes) + 1, dtype=np.int64)
    at = ragged_positions(first[:-1], np.maximum(np.diff(first) - WINDOW + 1, 0))
    if len(at):
        window = mix64(span_hashes(running_hashes(hashes), at, at + WINDOW) + text[at].astype(np.uint64))
        order = np.argsort(window, kind="stable")
        gap = np.where(np.diff(window[order]) == 0, np.diff(at[order]), len(hashes))
        nearest = np.empty(len(at), dtype=np.int64)
        nearest[order] = np.minimum(np.append(gap, len(hashes)), np.append(len(hashes), gap))
        at, nearest = at[nearest < len(hashes)], nearest[nearest < len(hashes)]
        # A run of L words gives L - 7 such windows in a row, none further from its like than the period.
        while len(at):
            new = np.append(True, (np.diff(at) != 1) | (np.diff(text[at]) != 0))
            size = np.diff(np.append(np.flatnonzero(new), len(at)))[np.cumsum(new) - 1]
            keep = (size > LEAST_WORDS - WINDOW) & (LEAST_PERIODS * nearest <= size + WINDOW - 1)
            if keep.all():
                break
            at, nearest = at[keep], nearest[keep]
        np.add.at(marked, at, 1)
        np.add.at(marked, at + WINDOW, -1)
    return np.flatnonzero(np.cumsum(marked)[:-1])


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words of several texts (``first``: each text's first word): text and ``start, length, period`` of every long run."""
    at = _candidates(hashes, first)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    text = np.searchsorted(first, at, side="right") - 1
    new = np.flatnonzero((np.diff(at) != 1) | (np.diff(text) != 0)) + 1
    place = np.insert(at, new, -1)
    runs = runs_between(np.where(place < 0, np.uint64(0), hashes[place]), place < 0)
    start = place[runs[:, 0]]
    text = np.searchsorted(first, start, side="right") - 1
    runs[:, 0] = start - first[text]
    order = np.lexsort((runs[:, 2], runs[:, 0], text))
    return text[order], runs[order]


_FIELDS = [
    ("n_runs", pa.int64()),
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("period", pa.int64()),
    ("exponent_milli", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed", pa.binary()),
]


def _describe(data: bytes, runs: list[list[int]]) -> tuple:
    """The columns of one text: its runs, the strongest one, and the text with each run cut to one period."""
    parts = data.split()
    if not runs:
        return 0, None, None, None, None, [], b" ".join(parts)
    start, length, period = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
    kept, at = [], 0
    for a, b in sorted((s + q, s + n) for s, n, q in runs):
        if b > at:
            kept += parts[at : max(a, at)]
            at = b
    named = [{"start": s, "length": n, "period": q} for s, n, q in runs]
    return len(runs), start, length, period, 1000 * length // period, named, b" ".join(kept + parts[at:])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            raw, offsets = flat_bytes(part.column("text"))
            starts, ends, first = words(raw, offsets)
            text, runs = find_runs(span_hashes(prefix_hashes(raw), starts, ends), first)
            bounds = np.searchsorted(text, np.arange(len(part) + 1)).tolist()
            data, runs = raw.tobytes(), runs.tolist()
            rows = [_describe(data[offsets[i] : offsets[i + 1]], runs[bounds[i] : bounds[i + 1]]) for i in range(len(part))]
            columns = [pa.array(c, t) for c, (_, t) in zip(zip(*rows), _FIELDS)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *[name for name, _ in _FIELDS]])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, all runs of each text, the strongest run, and the text without the repetitions.

    A run has at least 24 words and three periods; overlapping runs are all reported. The strongest
    run (``start``, ``length``, ``period``, ``exponent_milli``: 1000 times length over period) has the most
    periods; of equals the first, then the one with the shorter period. ``collapsed`` keeps each run's
    first period and joins the remaining words by one blank. A null or blank text has no runs and
    collapses to nothing. Every row counts on its own, also rows that repeat an id; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = "n_runs long, start long, length long, period long, exponent_milli long"
    return rows.mapInArrow(_batches, f"doc_id long, {fields}, runs array<struct<start long, length long, period long>>, collapsed binary")


def run_digests(documents: DataFrame) -> DataFrame:
    """``periodic_runs`` with checksums in place of the list of runs and the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    columns = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli"]
    return periodic_runs(documents).select(
        *columns, F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    )
