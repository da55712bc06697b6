"""Exact Jaccard similarity join of documents over their five-word shingles, in size-banded tiles with bitmap signatures.

1. Every text becomes its set of shingle hashes. Equal sets are one class, of which one text takes part.
2. Shingles have one order for all texts: rare ones first. Two sets that are similar enough share a
   shingle among the first fifth of each, so classes meet in a tile for each shingle found there in several classes.
   How frequent a shingle is comes from counters of fixed number that all texts add to. They only set the
   order, so shingles that share a counter cost time, not results.
3. A tile holds sets of one size band (sizes double from band to band; sets near the lower end also join the
   band below). Each set has a bitmap in which every shingle turns one bit, wide enough for its band. Bits
   that differ between two bitmaps stand for different shingles, so they bound the overlap from above.
4. Pairs within the bound are compared by exact intersection of the sorted sets. First each set meets the closest
   one of its tile; links join components; tiles that still hold several components have all
   remaining pairs between them compared.

Tiles have a limit on their rows that falls with the band, so that the sets of a tile fit in memory. Larger
tiles are first joined through one member. If several components are left, they are cut into blocks,
and every block of the largest component meets every block of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.near_duplicates import connect, flat_sizes, shingle_sets, text_key
from metricwatch.llm.text_arrays import mix64, ragged_positions, slices
from metricwatch.session import ship_package, stage

LEAST_PERCENT = 80
COUNTERS = 1 << 17
LEAST_BAND = 6  # sets of up to 127 shingles share the lowest band
TILE_BYTES = 24 << 20
TILE_ROWS = 4000
_TOP = np.uint64(64 - 17)


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    bounds = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> _TOP).astype(np.int64)


def shingle_ranks(documents: DataFrame) -> np.ndarray:
    """One rank for each counter: 0 for usual ones, more for every doubling of what a counter has beyond chance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                counts += np.bincount(_counter(shingle_sets(part.column("text"))[0]), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["counter", "n"])

    found = documents.select("text").mapInArrow(run, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    usual = np.median(counts)
    excess = (counts - usual) / (6 * np.sqrt(usual) + 8)
    return np.where(excess < 1, 0, 1 + np.log2(np.maximum(excess, 1))).astype(np.uint8)


def bitmap_bits(band: int) -> int:
    """Bits of a bitmap in a band, whose sets have between ``2 ** band`` and ``2.5 * 2 ** band`` shingles."""
    return 2 << band


def bitmaps(sets: np.ndarray, at: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of all sets in one array of bytes, and their offsets. Each shingle turns one bit."""
    bits = np.where(np.diff(at) > 0, 2 << bands, 0)
    start = np.cumsum(bits) - bits
    own = np.repeat(np.arange(len(bits)), np.diff(at))
    place = start[own] + (sets & (bits[own] - 1).astype(np.uint64)).astype(np.int64)
    turned = np.bincount(place, minlength=int(bits.sum())) & 1
    return np.packbits(turned.astype(np.uint8), bitorder="little"), np.append(start, bits.sum()) // 8


def _describe(ranks: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digests, band, bitmap and first shingles of every text's set, with a number for the row."""
    row = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
    for batch in batches:
        for part in slices(batch):
            sets, at = shingle_sets(part.column("text"))
            sizes = np.diff(at)
            filled = np.flatnonzero(sizes)
            sums = np.zeros((2, len(part)), dtype=np.uint64)
            if len(filled):
                sums[0, filled] = np.add.reduceat(mix64(sets + np.uint64(1)), at[filled])
                sums[1, filled] = np.add.reduceat(mix64(sets ^ np.uint64(0xA5A5A5A5)), at[filled])
            bands = np.maximum(np.frexp(np.maximum(sizes, 1))[1] - 1, LEAST_BAND).astype(np.int64)
            own = np.repeat(np.arange(len(part)), sizes)
            order = np.lexsort((sets, ranks[_counter(sets)], own))
            # Similar sets share at least 80 % of either one, so one of the first 20 % (and one more) is common.
            first = np.where(sizes > 0, sizes - -(-LEAST_PERCENT * sizes // 100) + 1, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(len(part))),
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array(sizes),
                    *[pa.array(x.view(np.int64)) for x in sums],
                    pa.array(bands, pa.int32()),
                    _binary(*bitmaps(sets, at, bands)),
                    pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(first)), pa.int32()), pa.array(sets[order][ragged_positions(at[:-1], first)].view(np.int64))
                    ),
                ],
                ["row", "doc_id", "text_key", "n_shingles", "digest_a", "digest_b", "band", "bitmap", "first"],
            )
            row += len(part)


def _tile(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Ids, components, sizes, whether a row belongs to the rest, and bitmaps folded to the tile's width, by ascending id."""
    table = table.combine_chunks().sort_by("id")
    width = bitmap_bits(table.column("band")[0].as_py()) // 64
    rows = [np.frombuffer(x, np.uint64) for x in table.column("bitmap").to_pylist()]
    folded = np.stack([np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in rows])
    return *(table.column(c).to_numpy(zero_copy_only=False) for c in ("id", "component", "n_shingles", "rest")), folded


def _possible(sizes: np.ndarray, maps: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper bound of the overlap of set i with each one before it, and whether it suffices for a link."""
    different = np.bitwise_count(maps[:i] ^ maps[i]).sum(axis=1, dtype=np.int64)
    both = np.minimum((sizes[:i] + sizes[i] - different) // 2, np.minimum(sizes[:i], sizes[i]))
    return both, 100 * both >= LEAST_PERCENT * (sizes[:i] + sizes[i] - both)


def _closest(table: pa.Table) -> pa.Table:
    """Each member of a tile with the member of another component that may overlap most, if they can be linked at all."""
    ids, groups, sizes, rest, maps = _tile(table)
    best, partner = np.zeros(len(ids)), np.full(len(ids), -1)
    for i in range(1, len(ids)):
        both, possible = _possible(sizes, maps, i)
        share = np.where(possible & (groups[:i] != groups[i]) & (rest[:i] | rest[i]), both / (sizes[:i] + sizes[i] - both), 0)
        k = int(np.argmax(share))
        if share[k] > 0:
            best[i], partner[i] = share[k], k
            closer = np.flatnonzero(share > best[:i])
            best[closer], partner[closer] = share[closer], i
    found = np.flatnonzero(partner >= 0)
    return pa.table({"a": ids[found], "b": ids[partner[found]]})


def _open_pairs(table: pa.Table) -> pa.Table:
    """Members of a tile that may still be linked to another component, in groups of those that belong together.

    A group is named by its members, so that the same group found in several tiles is compared once.
    """
    ids, groups, sizes, rest, maps = _tile(table)
    label = np.full(len(ids), -1)
    for i in range(1, len(ids)):
        found = np.flatnonzero(_possible(sizes, maps, i)[1] & (groups[:i] != groups[i]) & (rest[:i] | rest[i]))
        if len(found):
            joined = np.unique(label[found])
            label[np.isin(label, joined[joined >= 0])] = i
            label[found] = label[i] = i
    ids, label = ids[label >= 0], label[label >= 0]
    names, which = np.unique(label, return_inverse=True)
    content = np.zeros(len(names), dtype=np.uint64)
    np.add.at(content, which, mix64(ids.astype(np.uint64) + np.uint64(1)))
    return pa.table({"tile": content[which].view(np.int64), "id": ids})


def similar(sizes: np.ndarray, both: np.ndarray, size: int) -> np.ndarray:
    return 100 * both >= LEAST_PERCENT * (sizes + size - both)


def _compare(table: pa.Table) -> pa.Table:
    """Links between the components of a group, from the exact overlap of their sorted sets. One link fewer than members at most."""
    ids, groups = table.column("id").to_numpy(), table.column("component").to_numpy().copy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("set").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    links: dict[str, list[int]] = {"a": [], "b": []}
    for i in range(1, len(ids)):
        near = (100 * sizes[:i] >= LEAST_PERCENT * sizes[i]) & (100 * sizes[i] >= LEAST_PERCENT * sizes[:i])
        for j in np.flatnonzero(near & (groups[:i] != groups[i])).tolist():
            if groups[j] != groups[i] and similar(sizes[j], len(np.intersect1d(sets[i], sets[j], assume_unique=True)), sizes[i]):
                links["a"].append(int(ids[j]))
                links["b"].append(int(ids[i]))
                groups[groups == groups[j]] = groups[i]
    return pa.table({k: pa.array(v, pa.int64()) for k, v in links.items()})


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist())
        both = [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)) for a, b in pairs]
        sizes = [np.diff(flat_sizes(batch.column(c))) // 8 for c in ("set_a", "set_b")]
        yield batch.select(["a", "b"]).filter(pa.array(similar(sizes[0], np.array(both, np.int64), sizes[1])))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.RecordBatch.from_arrays([part.column("id"), _binary(*shingle_sets(part.column("text")))], ["id", "set"])


class _Join:
    """Classes, their texts, and the links found so far."""

    def __init__(self, documents: DataFrame, classes: DataFrame):
        self.documents, self.classes = documents, classes
        self.links: DataFrame | None = None
        self.components: DataFrame | None = None

    def with_components(self, tiles: DataFrame) -> DataFrame:
        """Rows with their component, without tiles that are one component."""
        if self.components is None:
            return tiles.withColumn("component", F.col("id"))
        known = tiles.join(self.components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = known.groupBy("tile").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
        return known.join(mixed.select("tile"), "tile", "left_semi")

    def sets_of(self, ids: DataFrame) -> DataFrame:
        wanted = self.classes.join(ids.distinct(), "id", "left_semi").select("id", "doc", "text_key")
        return stage(self.documents.join(wanted, ["doc", "text_key"]).select("id", "text").mapInArrow(_full_sets, "id long, set binary").dropDuplicates(["id"]))

    def confirm(self, pairs: DataFrame) -> None:
        """Compare pairs on their full sets and take in those that are links."""
        pairs = stage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        sets = self.sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        side = lambda c: sets.select(F.col("id").alias(c), F.col("set").alias(f"set_{c}"))
        self.add(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(_confirm, "a long, b long"))

    def add(self, links: DataFrame) -> None:
        links = stage(links)
        self.links = links if self.links is None else self.links.unionByName(links)
        self.components = connect(self.links)


def _most_rows() -> Column:
    """Rows of a tile whose sets take up TILE_BYTES at most."""
    return F.greatest(F.lit(2), F.least(F.lit(TILE_ROWS), (F.lit(TILE_BYTES) / (20 * F.pow(F.lit(2), "band"))).cast("int")))


def _blocks(tiles: DataFrame) -> DataFrame:
    """Cut large tiles so that all pairs between components meet: blocks of the largest component with those of the rest."""
    sizes = tiles.groupBy("tile", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("tile").agg(F.max(F.struct("n", "component")).alias("x"), F.sum("n").alias("size"))
    known = tiles.join(largest, "tile").withColumn("rest", F.col("component") != F.col("x.component"))
    half = F.greatest(F.lit(1), _most_rows() / 2)
    known = known.withColumn("n_main", F.ceil(F.col("x.n") / half).cast("int")).withColumn("n_rest", F.ceil((F.col("size") - F.col("x.n")) / half).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("rest"), F.col("n_rest")).otherwise(F.col("n_main"))).cast("int")
    # A block of the rest meets every block of the largest component (numbered below zero) and every block of the rest.
    known = known.withColumn("own", F.when(F.col("rest"), own).otherwise(-1 - own))
    others = F.when(F.col("rest"), F.sequence(-F.col("n_main"), F.col("n_rest") - 1)).otherwise(F.sequence(F.lit(0), F.col("n_rest") - 1))
    met = known.withColumn("other", F.explode(others))
    return met.withColumn("tile", F.xxhash64("tile", F.least("own", "other"), F.greatest("own", "other"))).select("tile", "band", "id", "rest")


def similarity_join(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of documents with ``doc_id, text``.

    Two texts are linked if at least 80 % of the union of their shingles is common to both. A component is
    named by the smallest id that links lead to. A text under five words is one shingle; a null text or one without words has none and is
    linked with nothing. Repeated rows count each; rows without an id link others, and carry the component they belong to
    (null if no member has an id). Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), text_key().alias("text_key"))
    ranks = spark.sparkContext.broadcast(shingle_ranks(documents))
    fields = "row long, doc_id long, text_key long, n_shingles long, digest_a long, digest_b long, band int, bitmap binary, first array<long>"
    signed = stage(documents.mapInArrow(lambda batches: _describe(ranks.value, batches), fields))
    digest = ["digest_a", "digest_b", "n_shingles"]
    equal = stage(signed.filter("n_shingles > 0").groupBy(*digest).agg(F.min("row").alias("id"), F.min("doc_id").alias("least")))
    classes = stage(
        signed.join(equal.select(F.col("id").alias("row")), "row", "left_semi").select(
            F.col("row").alias("id"), F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), "text_key", "n_shingles", "band", "bitmap", "first"
        )
    )
    join = _Join(documents.withColumn("doc", F.coalesce("doc_id", F.lit(-(2**63)))), classes)

    # A set whose size is near the lower end of its band may have partners in the band below.
    lower = (F.col("band") > LEAST_BAND) & (LEAST_PERCENT * F.col("n_shingles") < 100 * F.pow(F.lit(2), "band"))
    bands = F.explode(F.when(lower, F.array("band", F.col("band") - 1)).otherwise(F.array("band")))
    rows = classes.select("id", F.explode("first").alias("shingle"), "band", "n_shingles").withColumn("band", bands)
    rows = stage(rows.select(F.xxhash64("shingle", "band").alias("tile"), "band", "id"))
    met = rows.groupBy("tile").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("id")).alias("members")).filter("size > 1")
    met = met.groupBy("size", "members").agg(F.min("tile").alias("tile"))  # tiles with the same members count once
    tiles = stage(rows.join(met.select("tile", "size"), "tile"))
    large = tiles.filter(F.col("size") > _most_rows()).select("tile", "band", "id")
    small = tiles.filter(F.col("size") <= _most_rows()).select("tile", "band", "id", F.lit(True).alias("rest"))
    if not large.isEmpty():
        join.confirm(large.join(large.groupBy("tile").agg(F.min("id").alias("a")), "tile").filter("id != a").select("a", F.col("id").alias("b")))
        small = stage(small.unionByName(_blocks(join.with_components(large))))

    sketches = classes.select("id", "n_shingles", "bitmap")
    members = lambda: join.with_components(small).join(sketches, "id").select("tile", "band", "id", "component", "n_shingles", "rest", "bitmap")
    join.confirm(members().groupBy("tile").applyInArrow(_closest, "a long, b long"))
    groups = stage(members().groupBy("tile").applyInArrow(_open_pairs, "tile long, id long").distinct())
    compared = join.with_components(groups).join(join.sets_of(groups.select("id")), "id").select("tile", "id", "component", "set")
    join.add(compared.groupBy("tile").applyInArrow(_compare, "a long, b long"))

    named = equal.join(join.components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stage(named.join(first, "component").select(*digest, "component_id"))
    return signed.select("doc_id", *digest).join(named, digest, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of very similar documents that each document belongs to."""
    return similarity_join(spark.read.parquet(f"{data_dir}/documents.parquet"))
