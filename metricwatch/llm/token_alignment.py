"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut the same bytes: a blank and the text. Where a token of each ends at the same byte,
the tokens before form a group; inside a group, tokens that share bytes are linked. How often two ids are
linked in the corpus tells which id of one vocabulary corresponds best to one of the other.

* Positions come from the byte-level tokenizer's character offsets and the other's piece offsets. A
  token that is only part of a character has no position of its own there, so it takes the length of
  its decoded bytes.
* Neither tokenizer joins a word with the blank or line end before the next one. So texts are cut there,
  each distinct part is encoded and aligned once in a while, and texts are put together from the results.
* Links are counted by id pair in one aggregation, and the counts are joined back to the texts' own pairs.
"""

from __future__ import annotations

import gc
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.llm.text_arrays import flat_bytes, prefix_hashes, ragged_positions, slices, span_hashes
from metricwatch.session import ship_package, stage

LINE_PARTS = 64
CACHED_PARTS = 400_000
BLANK, NEWLINE = 0x20, 0x0A
LEAD = (None, " a", 2)  # a part that may stand before any other
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True
_ENCODERS: dict[tuple[str, str], "_Pair"] = {}


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _byte_ends(raw: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte position at which each token ends, from the character where it ends.

    Tokens that end at the same character are parts of it: their decoded bytes (``sizes``) place them.
    """
    at = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))[ends]
    shared = np.append(np.diff(at) == 0, False)
    shared[1:] |= shared[:-1]
    return np.where(shared, np.cumsum(sizes), at)


class _Pair:
    """Both tokenizers, the bytes of all their tokens, and the aligned parts seen so far."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        letters = byte_level_alphabet()
        special = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        self.bytes_a = {i: special.get(i) or bytes(letters[c] for c in t) for t, i in self.a.get_vocab().items()}
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        # A text may be cut before a blank or line end that no piece holds after another character.
        self.marks = [m for m in (BLANK, NEWLINE) if not any(m in p.lstrip(b" ") for p in self.bytes_b if len(p) > 1)]
        self.known: dict[int | None, tuple | None] = {}

    def encode(self, lines: list[str]) -> tuple[list[bool], list[np.ndarray]]:
        """For lines that start with a blank: whether both tokenizers keep all bytes of each, and the ids and byte ends of those laid end to end."""
        first = self.a.encode_batch(lines, add_special_tokens=False)
        second = self.b.encode([line[1:] for line in lines], return_type="offset_mapping", num_threads=1)
        kept, text, at = [], [], 0
        ids: tuple[list, list] = ([], [])
        ends: tuple[list, list] = ([], [])
        pieces: tuple[list, list] = ([], [])
        for line, x, y in zip(lines, first, second):
            found = x.ids, y["ids"]
            decoded = [self.bytes_a[i] for i in found[0]], [self.bytes_b[i] for i in found[1]]
            kept.append(b"".join(decoded[0]) == b"".join(decoded[1]) == line.encode())
            if kept[-1]:
                for side, (offsets, start) in enumerate(((x.offsets, at), (y["offsets"], at + 1))):  # the second doesn't count the first blank
                    ids[side].extend(found[side])
                    pieces[side].extend(decoded[side])
                    ends[side].extend([start + end for _, end in offsets])
                text.append(line)
                at += len(line)
        raw = np.frombuffer("".join(text).encode(), np.uint8)
        out = []
        for side in (0, 1):
            sizes = np.fromiter(map(len, pieces[side]), np.int64, len(pieces[side]))
            out += [np.array(ids[side], np.int64), _byte_ends(raw, np.array(ends[side], np.int64), sizes)]
        return kept, out


def align(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray, parts: np.ndarray) -> list[tuple]:
    """For each part of the bytes (``parts``: their ends): token counts, number of groups, the groups as text, linked id pairs.

    Tokens overlap once for each stretch between neighbouring token ends of either side.
    """
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group = np.concatenate([np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)])
    side = np.repeat([0, 1], [len(ends_a), len(ends_b)])
    order = np.lexsort((side, group))  # stable: tokens stay in order
    group, side = group[order], side[order]
    after = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=0))
    signs = (",", "|", ";")
    names = np.concatenate([ids_a, ids_b])[order].tolist()
    texts = [f"{i}{signs[k]}" for i, k in zip(names, after.tolist())]
    cuts = np.union1d(ends_a, ends_b)
    pairs = (ids_a[np.searchsorted(ends_a, cuts)] << 32) | ids_b[np.searchsorted(ends_b, cuts)]
    bounds = [np.searchsorted(x, parts, side="right") for x in (ends_a, ends_b, common, cuts)]
    counts = np.diff(np.stack(bounds), axis=1, prepend=0).T.tolist()
    out, at, link = [], 0, 0
    for n_a, n_b, n_groups, n_links in counts:
        out.append((n_a, n_b, n_groups, n_links, "".join(texts[at : at + n_a + n_b]).encode(), pairs[link : link + n_links].tobytes()))
        at, link = at + n_a + n_b, link + n_links
    return out


def _learn(pair: _Pair, parts: list[tuple[int, str, int]]) -> None:
    """Encode and align new parts (key, text, bytes).

    Parts share lines that start with a word of their own. Only a part with white space after its first
    blank starts its line itself, and one that ends in white space has nothing after it.
    """
    shared = [x for x in parts if not (x[1][1:2].isspace() or x[1][-1].isspace())]
    lines = [[LEAD, *shared[i : i + LINE_PARTS]] for i in range(0, len(shared), LINE_PARTS)]
    lines += [[x] if x[1][1:2].isspace() else [LEAD, x] for x in parts if x[1][1:2].isspace() or x[1][-1].isspace()]
    while lines:
        kept, encoded = pair.encode(["".join(p for _, p, _ in line) for line in lines])
        whole = [x for line, k in zip(lines, kept) if k for x in line]
        found = align(*encoded, np.cumsum([n for *_, n in whole], dtype=np.int64))
        pair.known.update(zip([key for key, *_ in whole], found))
        broken = [line for line, k in zip(lines, kept) if not k]
        pair.known.update((line[-1][0], None) for line in broken if len(line) <= 2)
        lines = [[LEAD, x] for line in broken if len(line) > 2 for x in line[1:]]


def _cuts(raw: np.ndarray, marks: list[int]) -> np.ndarray:
    """Blanks and line ends (``marks``) between two characters that are surely no white space. Both tokenizers start a token there."""
    if len(raw) < 3:
        return np.zeros(0, np.int64)
    padded = np.concatenate([np.full(3, BLANK, np.uint8), raw, np.full(3, BLANK, np.uint8)])
    at = np.flatnonzero(np.isin(raw, marks)) + 3
    a, b, c, d, e = (padded[at + k] for k in (-3, -2, -1, 1, 2))
    # White space beyond ASCII: C2 85, C2 A0, and characters that start with E1 9A, E2 80, E2 81 or E3 80.
    wide = lambda x, y: (x >= 0xE1) & (x <= 0xE3) & ((y == 0x9A) | (y == 0x80) | (y == 0x81))
    narrow = lambda x, y: (x == 0xC2) & ((y == 0x85) | (y == 0xA0))
    plain = ~(_SPACE[c] | _SPACE[d] | wide(a, b) | narrow(b, c) | wide(d, e) | narrow(d, e))
    return at[plain] - 3


def _slice(pair: _Pair, batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, offsets = flat_bytes(batch.column("text"))
    filled = np.flatnonzero(np.diff(offsets))
    # every text gets a blank in front
    data = np.full(len(raw) + len(batch), BLANK, dtype=np.uint8)
    data[np.arange(len(raw)) + np.repeat(np.arange(len(batch)) + 1, np.diff(offsets))] = raw
    offsets = offsets + np.arange(len(offsets))
    inner = _cuts(data, pair.marks)
    starts = np.union1d(inner[~np.isin(inner + 1, offsets)], offsets[filled])
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.append(starts[1:], offsets[-1])
    ends = np.minimum(ends, offsets[text_of + 1])
    distinct, at, which = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
    keys = distinct.tolist()
    if len(pair.known) > CACHED_PARTS:
        pair.known.clear()
    new = [i for i, k in enumerate(keys) if k not in pair.known]
    if new:
        whole, a, b = data.tobytes(), starts[at[new]].tolist(), ends[at[new]].tolist()
        gc.disable()  # the many small tuples made here hold no cycles to look for
        _learn(pair, [(keys[i], whole[x:y].decode(), y - x) for i, x, y in zip(new, a, b)])
        gc.enable()
    found = [pair.known[k] for k in keys]
    broken = np.array([x is None for x in found], dtype=bool)
    sizes = np.array([(0, 0, 0, 0) if x is None else x[:4] for x in found], dtype=np.int64).reshape(-1, 4)
    lost = np.zeros(len(batch), dtype=bool)
    lost[text_of[broken[which]]] = True
    counts = np.zeros((len(batch), 4), dtype=np.int64)
    first = np.searchsorted(text_of, np.arange(len(batch) + 1))
    kept = np.flatnonzero((np.diff(first) > 0) & ~lost)
    if len(starts):
        running = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(sizes[which], axis=0)])
        counts[kept] = (running[first[1:]] - running[first[:-1]])[kept]
    groups = [x and x[4] for x in found]
    digests = [""] * len(batch)
    order = which.tolist()
    for i in kept.tolist():
        digests[i] = hashlib.sha256(b"".join([groups[k] for k in order[first[i] : first[i + 1]]])[:-1]).hexdigest()
    # distinct id pairs of each text, with how often they are linked
    pairs = np.frombuffer(b"".join([x[5] for x in found if x]), dtype=np.int64)
    begin = np.cumsum(sizes[:, 3]) - sizes[:, 3]
    use = ~lost[text_of]
    link = pairs[ragged_positions(begin[which[use]], sizes[which[use], 3])]
    text = np.repeat(text_of[use], sizes[which[use], 3])
    pairs_in_all = len(pair.bytes_a) * len(pair.bytes_b)
    distinct, times = np.unique(text * pairs_in_all + (link >> 32) * len(pair.bytes_b) + (link & 0xFFFFFFFF), return_counts=True)
    text, link = np.divmod(distinct, pairs_in_all)
    link = (link // len(pair.bytes_b) << 32) | link % len(pair.bytes_b)
    bounds = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            *[pa.array(c) for c in counts.T],
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(bounds, pa.array(link)),
            pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32())),
        ],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
    )


def aligned_texts(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Token and group counts, a digest of the groups, and the linked id pairs of every text.

    ``pairs`` holds ``id_a << 32 | id_b``, ``times`` how often the text links them. The digest is the SHA-256 of
    ``a1,a2|b1;a3|b2,b3`` (ids in order, one group after the other). Null and empty texts, and texts of which a
    tokenizer doesn't keep every byte, have no tokens and an empty digest. Each row counts on its own.
    ``byte_level`` (tokenizers) and ``pieces`` (sentencepiece) are files found under these paths on every machine.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _ENCODERS.setdefault((byte_level, pieces), None) or _Pair(byte_level, pieces)
        _ENCODERS[byte_level, pieces] = pair
        for batch in batches:
            for part in slices(batch):
                yield _slice(pair, part)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
    return rows.mapInArrow(run, f"{counts}, groups_sha256 string, pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: links of each id pair in all texts, and whether no other first id is linked more often with that second id."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(F.col("x.pairs").alias("pair"), F.col("x.times").alias("n"))
    counts = links.groupBy("pair").agg(F.sum("n").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    return counts.select("pair", "count", (F.col("count") == highest).alias("best"))


def tokenizer_alignment(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``aligned_texts`` with ``n_best`` and ``count_sum``: how well each text's links agree with the whole corpus.

    ``n_best`` counts links whose id pair is the most frequent one of its second id (ties included);
    ``count_sum`` adds up the corpus-wide counts of all links.
    """
    aligned = stage(aligned_texts(documents, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()))
    counts = stage(pair_counts(aligned))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("n"))
    sums = links.hint("merge").join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(*columns, zero("n_best"), zero("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary correspond on every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return tokenizer_alignment(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
