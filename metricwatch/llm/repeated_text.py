"""Remove passages that already stand in an earlier document, down to the byte.

A byte goes if some 50-byte string over it also starts in a document with a smaller id.

Texts equal to an earlier document's go whole (if they hold a window at all), and only the first of
equal texts is compared with others.

Every 50-byte window has an anchor: the smallest hash of the 20-byte strings in it. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a text is a short
list of stretches with one anchor each. Anchors found in a single document rule out its
windows. Of the rest, each task first settles the repeats among its own texts, so a passage that
very many documents share leaves a task about once. What is open is grouped by anchor, each group's
windows are sorted, and the smallest document id among equal windows decides. Repeats come back as
runs, not as single bytes.

Anchors that several documents share are sent to all tasks as a bit set, and so are the texts with
repeats, since only these meet their runs in a join. Both sets are sized from the number of their members. They stop
growing at 128 MB; beyond, they let more windows and texts through, which doesn't change the result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.text_arrays import flat_bytes, prefix_hashes, ragged_positions, slices, span_hashes
from metricwatch.session import ship_package, stage

WINDOW = 50
GRAM = 20
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30
BITS_EACH = 8
GROUP_TEXT_BYTES = 3 << 20


def stretches(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: text, first window, number of windows, anchor."""
    none = np.zeros(0, np.int64)
    starts = ragged_positions(offsets[:-1], np.maximum(np.diff(offsets) - WINDOW + 1, 0))
    if not len(starts):
        return none, none, none, none.view(np.uint64)
    at = np.arange(len(raw) - GRAM + 1)
    least = span_hashes(prefix_hashes(raw), at, at + GRAM)
    covered, wanted = 1, WINDOW - GRAM + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    anchor = least[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)
    head = np.flatnonzero(new)
    text = np.searchsorted(offsets, starts[head], side="right") - 1
    return text, starts[head], np.diff(np.append(head, len(starts))), anchor[head]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            text, _, _, anchor = stretches(*flat_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), part.column("doc").take(pa.array(text))], ["anchor", "doc"])


def _consecutive(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first and of the last entry of each run of consecutive numbers."""
    new = np.append(True, np.diff(at) != 1)[: len(at)]
    return np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[: len(at)])


def _later_windows(raw: np.ndarray, sizes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For byte strings laid end to end: start and string of each window, and whether a smaller document has it too."""
    at = ragged_positions(np.cumsum(sizes) - sizes, sizes - WINDOW + 1)
    own = np.repeat(np.arange(len(sizes)), sizes - WINDOW + 1)
    if not len(at):
        return at, own, np.zeros(0, dtype=bool)
    hashes = span_hashes(prefix_hashes(raw), at, at + WINDOW)
    order = np.argsort(hashes)
    head = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    earliest = np.minimum.reduceat(doc[own[order]], head)
    again = np.zeros(len(at), dtype=bool)
    again[order] = np.repeat(earliest, np.diff(np.append(head, len(at)))) < doc[own[order]]
    return at, own, again


def _repeats(table: pa.Table) -> pa.Table:
    """Byte runs of each document whose windows also stand in an earlier one, with the runs settled before."""
    table = table.combine_chunks()
    sizes = np.asarray(pc.binary_length(table.column("bytes")), dtype=np.int64)
    settled = table.filter(pa.array(sizes == 0)).select(["doc", "key", "start", "end"])
    table, sizes = table.filter(pa.array(sizes > 0)), sizes[sizes > 0]
    raw = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
    at, own, again = _later_windows(raw, sizes, table.column("doc").to_numpy())
    at, own = at[again], own[again]
    first, last = _consecutive(at)
    own = own[first]
    offset = table.column("start").to_numpy()[own] - (np.cumsum(sizes) - sizes)[own]
    found = table.select(["doc", "key"]).take(pa.array(own))
    found = found.append_column("start", pa.array(at[first] + offset)).append_column("end", pa.array(at[last] + offset + WINDOW))
    return pa.concat_tables([settled, found])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[list] = [[], [], [], [], []]
        for text, copy, runs in zip(batch.column("text"), batch.column("copy"), batch.column("runs")):
            data = (text.as_py() or "").encode()
            found = [(r["start"], r["end"]) for r in runs.as_py() or ()]
            if copy.as_py() and len(data) >= WINDOW:
                found = [(0, len(data))]
            kept, at, spans, removed = [], 0, 0, 0
            for start, end in sorted(found):
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans, at = spans + 1, start
                removed += max(end - at, 0)
                at = max(at, end)
            kept.append(data[at:])
            rest = b"".join(kept)
            for column, value in zip(rows, (len(data), removed, spans, hashlib.sha256(rest).hexdigest(), rest)):
                column.append(value)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(rows, types)]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


class _Members:
    """A bit set of hashed numbers that every task holds. It may answer yes for others too, never no for a member."""

    def __init__(self, numbers: DataFrame, column: str):
        self.size = LEAST_BITS
        while self.size < min(BITS_EACH * numbers.count(), MOST_BITS):
            self.size *= 2
        placed = numbers.select(F.pmod(column, F.lit(self.size)).alias("bit"))
        mask = F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits")
        packed = placed.groupBy(F.expr("cast(bit div 32 as int)").alias("word")).agg(mask).toArrow()
        bits = np.zeros(self.size // 32, dtype=np.uint32)
        bits[packed.column("word").to_numpy()] = packed.column("bits").to_numpy().astype(np.uint32)
        self.bits = numbers.sparkSession.sparkContext.broadcast(bits)

    def holds(self, numbers: np.ndarray) -> np.ndarray:
        place = numbers.view(np.int64) % self.size
        return (self.bits.value[place // 32] >> (place % 32).astype(np.uint32)) & np.uint32(1) == 1


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` (the remaining bytes) for every row.

    A null text counts as empty. Rows that repeat an id don't clean each other; rows without an
    id count as later than all others.
    """
    spark = documents.sparkSession
    ship_package(spark)
    last = F.lit(2**63 - 1)
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumns({"key": F.xxhash64("text"), "n_bytes": F.octet_length("text")})
    equal = rows.groupBy("key", "n_bytes").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    equal = stage(equal.filter("first < last").drop("last"))
    rows = rows.join(equal, ["key", "n_bytes"], "left").withColumn("copy", F.coalesce(F.col("first") < F.col("doc"), F.lit(False)))
    firsts = rows.filter(~F.col("copy"))
    anchors = firsts.select("doc", "text").mapInArrow(_anchors, "anchor long, doc long")
    shared = anchors.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b")
    known = _Members(stage(shared.select("anchor")), "anchor")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw, offsets = flat_bytes(part.column("text"))
                text, start, n, anchor = stretches(raw, offsets)
                keep = known.holds(anchor)
                text, start, n, anchor = text[keep], start[keep], n[keep], anchor[keep]
                sizes = n + WINDOW - 1
                data = raw[ragged_positions(start, sizes)]
                at, own, again = _later_windows(data, sizes, part.column("doc").to_numpy()[text])
                place = at + (start - np.cumsum(sizes) + sizes)[own]
                done, done_text = place[again], text[own[again]]
                a, b = _consecutive(done)
                left, left_place, left_own = at[~again], place[~again], own[~again]
                c, d = _consecutive(left)
                # settled runs carry no bytes and are dealt by their text, open ones by their anchor
                of = np.concatenate([done_text[a], text[left_own[c]]])
                begin = np.concatenate([done[a], left_place[c]])
                end = np.concatenate([done[b], left_place[d]]) + WINDOW
                lengths = left[d] - left[c] + WINDOW
                bounds = np.concatenate([np.zeros(len(a) + 1, np.int64), np.cumsum(lengths)]).astype(np.int32)
                key = part.column("key").to_numpy()[of]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([key[: len(a)], anchor.view(np.int64)[left_own[c]]])),
                        pa.array(part.column("doc").to_numpy()[of]),
                        pa.array(key),
                        pa.array(begin - offsets[of]),
                        pa.array(end - offsets[of]),
                        pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(bounds), pa.py_buffer(data[ragged_positions(left[c], lengths)])]),
                    ],
                    ["anchor", "doc", "key", "start", "end", "bytes"],
                )

    size = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    group = F.pmod(F.xxhash64("anchor"), F.lit(max(1, math.ceil(size / GROUP_TEXT_BYTES)))).alias("group")
    found = firsts.select("doc", "key", "text").mapInArrow(compared, "anchor long, doc long, key long, start long, end long, bytes binary")
    runs = found.select(group, "doc", "key", "start", "end", "bytes").groupBy("group").applyInArrow(_repeats, "doc long, key long, start long, end long")
    per_text = stage(runs.groupBy("doc", "key").agg(F.collect_list(F.struct("start", "end")).alias("runs")))
    changed = _Members(per_text, "key")

    def repeating(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(changed.holds(batch.column("key").to_numpy())))

    def unchanged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies, which go whole, and first texts without repeats."""
        for batch in batches:
            copy = batch.column("copy").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(copy | ~changed.holds(batch.column("key").to_numpy())))

    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    some = firsts.select("doc_id", "doc", "key", "text", "copy").mapInArrow(repeating, "doc_id long, doc long, key long, text string, copy boolean")
    some = some.join(per_text, ["doc", "key"], "left").select("doc_id", "text", "copy", "runs").mapInArrow(_clean, fields)
    none = F.lit(None).cast("array<struct<start: long, end: long>>").alias("runs")
    whole = rows.select("doc_id", "key", "text", "copy", none)
    rest = whole.mapInArrow(lambda batches: _clean(unchanged(batches)), fields)
    return some.unionByName(rest)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a checksum of what is left."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
