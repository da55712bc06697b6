"""Sum-of-squares packing: cut tokenized documents into pieces and fill fixed-length training sequences.

Each piece goes where the squared counts of open sequences per remaining gap become smallest
(a new sequence is one of the choices). That keeps gaps of every size available, so few
sequences end up partly filled.

Pieces are dealt at random, by a hash of document, piece and row, to groups of bounded size, and
each group fills its own sequences. A group holds tens of thousands of pieces, so the few
sequences left open at its end cost well under one percent.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.text_arrays import SPACE as _SPACE
from metricwatch.llm.text_arrays import flat_bytes, prefix_hashes, ragged_positions, slices, span_hashes, words
from metricwatch.session import ship_package

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 40_000
GROUP_TEXT_BYTES = 48 << 20
_CACHED_RUNS = 200_000  # some 35 MB in each Python worker
_run_ids: dict[str, dict[int, bytes]] = {}
_tokenizers: dict[str, tuple] = {}
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_CUTS = np.arange(256) < 0x80  # bytes at whose border with a letter a word may be cut
_CUTS[[ord("'"), ord("|")]] = False
_CUTS[_ASCII_LETTER] = False


def _tokenizer(path: str):
    """The tokenizer, and for each id whether it ends a word."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        _tokenizers[path] = tokenizer, ends
    return _tokenizers[path]


def _encode_runs(runs: list[str], path: str) -> list[bytes]:
    """Token ids of each run of characters. Runs of letters share calls: each is one word to the tokenizer."""
    tokenizer, ends = _tokenizer(path)
    out: list[bytes] = [b""] * len(runs)
    plain = [i for i, r in enumerate(runs) if r.isalpha()]
    if plain:
        lines = [" ".join(runs[i] for i in plain[a : a + 64]) for a in range(0, len(plain), 64)]
        ids = np.array([i for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False) for i in e.ids], dtype="<u4")
        stops = (np.flatnonzero(ends[ids]) + 1) * 4
        if len(stops) == len(plain):
            data, begin = ids.tobytes(), 0
            for i, stop in zip(plain, stops.tolist()):
                out[i], begin = data[begin:stop], stop
        else:
            plain = []
    single = sorted(set(range(len(runs))) - set(plain))
    for i, e in zip(single, tokenizer.encode_batch_fast([runs[i] for i in single], add_special_tokens=False)):
        out[i] = np.array(e.ids, dtype="<u4").tobytes()
    return out


def tokenize(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and each text's token count.

    The tokenizer ignores case, drops white space, and never joins a letter with white space,
    a digit or a sign (save for endings such as ``'s`` and its special tokens, which stay
    whole). So each distinct run is encoded once, and its ids are copied to all its places.
    """
    raw, offsets = flat_bytes(texts)
    starts, ends, first = words(raw, offsets)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
    letter, other = _ASCII_LETTER[raw], _CUTS[raw]
    inside = np.flatnonzero((letter[:-1] & other[1:]) | (other[:-1] & letter[1:])) + 1
    inside = inside[~(_SPACE[raw[inside]] | _SPACE[raw[inside - 1]])]
    inside = inside[~np.isin(inside, offsets, assume_unique=False)]
    starts, ends = np.sort(np.concatenate([starts, inside])), np.sort(np.concatenate([ends, inside]))
    first = np.searchsorted(starts, offsets)
    data = raw.tobytes()
    hashes = span_hashes(prefix_hashes(raw, lower=b"<|" not in data), starts, ends)
    distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    known = _run_ids.setdefault(path, {})
    if len(known) > _CACHED_RUNS:
        known.clear()
    keys = distinct.tolist()
    new = [i for i, h in enumerate(keys) if h not in known]
    spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist()) if new else ()
    known.update(zip([keys[i] for i in new], _encode_runs([data[a:b].decode() for a, b in spans], path)))
    pieces = [known[h] for h in keys]
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    ids = np.frombuffer(b"".join(pieces), dtype="<u4")
    per_run = sizes[which]
    running = np.concatenate([[0], np.cumsum(per_run)])
    return ids[ragged_positions((np.cumsum(sizes) - sizes)[which], per_run)], np.diff(running[first])


def _pieces(batch: pa.RecordBatch, path: str, capacity: int) -> pa.RecordBatch:
    ids, counts = tokenize(batch.column("text"), path)
    ends = np.cumsum(counts + 1)
    stream = np.full(int(ends[-1]) if len(ends) else 0, END_ID, dtype="<u4")
    stream[ragged_positions(ends - counts - 1, counts)] = ids
    n_pieces = -(-(counts + 1) // capacity)
    doc = np.repeat(np.arange(len(counts)), n_pieces)
    piece = ragged_positions(np.zeros(len(counts), np.int64), n_pieces)
    start = piece * capacity
    length = np.minimum(capacity, (counts + 1)[doc] - start)
    bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int64) * 4
    binary = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(stream)])
    return pa.RecordBatch.from_arrays(
        [
            *[batch.column(c).take(pa.array(doc)) for c in ("doc_id", "document")],
            pa.array(piece, pa.int32()),
            pa.array(start),
            pa.array(length),
            binary.cast(pa.binary()),
        ],
        ["doc_id", "document", "piece", "start", "length", "ids"],
    )


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, followed by an end id, cut into pieces of at most ``capacity``.

    Returns ``doc_id, document, piece, start, length, ids`` (little-endian unsigned 32-bit); ``document``
    numbers the rows, which should come from a table and not from a shuffle, so that a repeated task numbers them alike. A null or
    empty text is a piece that holds the end id alone. Only documents longer than the capacity
    are cut. Other input columns are ignored; repeated rows are separate documents.
    ``tokenizer`` is a tokenizer file found under that path on every machine.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _pieces(part, tokenizer, capacity)

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("document"))
    return columns.mapInArrow(run, "doc_id long, document long, piece int, start long, length long, ids binary")


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, dtype=np.int64)
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        # Moving a sequence from gap g to g - n changes the sum of squares by
        # 2 * (count[g - n] - count[g] + 1); a full sequence is no longer counted.
        change = 2 * (count[: capacity + 1 - n] - count[n:] + 1)
        change[0] = 1 - 2 * count[n]
        change[count[n:] == 0] = np.iinfo(np.int64).max
        fresh = 2 * count[capacity - n] + 1 if n < capacity else 0
        best = int(np.argmin(change))
        if change[best] <= fresh:
            gap = best + n
            where = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, where = capacity, used
            used += 1
        sequence[i], offset[i] = where, capacity - gap
        if gap > n:
            open_at[gap - n].append(where)
            count[gap - n] += 1
    return sequence, offset


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Replace ``document`` by ``sequence_id`` and ``offset`` in pieces with ``document, piece, length``; other columns pass through.

    ``groups`` is the number of groups that fill their sequences independently. Offsets in a
    sequence have no gaps, and no sequence exceeds ``capacity``. Pieces are dealt by the number of their
    document, which spreads rows without an id or with the same one.
    """
    ship_package(pieces.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "document")

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("document", "ascending"), ("piece", "ascending")]).drop_columns(["document"])
        sequence, offset = fill_sequences(table.column("length").to_numpy(), capacity)
        return table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))

    group = F.pmod(F.xxhash64("document", "piece"), F.lit(groups))
    return pieces.groupBy(group).applyInArrow(run, f"{schema}, sequence_id long, offset long")


def group_count(documents: DataFrame) -> int:
    """How many packing groups keep each one's pieces and tokens within a task's memory."""
    n, size = documents.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return max(1, math.ceil(n / GROUP_PIECES), math.ceil(size / GROUP_TEXT_BYTES))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes: one row per piece, with a checksum of its token ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(documents, tokenizer).select("doc_id", "document", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, group_count(documents))
