"""Near-duplicate documents by a chosen-path set similarity join over five-word shingles.

1. Every text becomes its set of shingle hashes, a digest of the whole set, and a signature of
   minwise tokens. Texts with equal sets are one class from here on, however many there are.
2. Independent trees branch the classes: a node picks token positions of the signature (4/3 on
   average, the inverse of the similarity sought), and classes with the same token there share
   a child. Similar sets stay together with high probability, others part after a step or two.
3. A node that has become small is compared exhaustively, first by signature. Enough trees are
   grown for pairs at the threshold to meet in a small node almost surely.
4. Each member's link to its closest partner is confirmed on the full sets, and confirmed links
   are joined to components. Where a node still holds similar members of different
   components, all of them are compared on their full sets.

A node whose members already belong to one component needs no more comparing. So thousands of
slightly different copies of one text give thousands of links, not millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.text_arrays import flat_bytes, mix64, prefix_hashes, slices, span_hashes, words
from metricwatch.session import ship_package, stage

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
TOKENS = 96
TREES = 14
SMALL_NODE = 2000
SPLIT_LEVELS = 3
LEAST_ESTIMATE = 0.5  # over five standard deviations below the similarity sought
_ODD = mix64(np.arange(7, 7 + 2 * TOKENS, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text in one array, and the offset of each text in it."""
    raw, offsets = flat_bytes(texts)
    starts, ends, first = words(raw, offsets)
    hashes = span_hashes(prefix_hashes(raw, lower=True), starts, ends)
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(texts)), counts)
    left = first[1:][text_of] - np.arange(len(starts))
    place = np.arange(len(starts)) - first[:-1][text_of]
    rolled = np.zeros(len(starts), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        rolled = mix64(rolled + np.where(left > k, padded[k : k + len(starts)], np.uint64(k + 1)))
    whole = (left >= SHINGLE_WORDS) | (place == 0)
    text_of, rolled = text_of[whole], rolled[whole]
    order = np.lexsort((rolled, text_of))
    text_of, rolled = text_of[order], rolled[order]
    new = np.ones(len(rolled), dtype=bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (text_of[1:] != text_of[:-1])
    return rolled[new], np.searchsorted(text_of[new], np.arange(len(texts) + 1))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    bounds = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets, at = shingle_sets(part.column("text"))
            filled = np.flatnonzero(np.diff(at))
            tokens = np.full((len(part), TOKENS), 0xFFFFFFFF, dtype=np.uint32)
            sums = np.zeros((2, len(part)), dtype=np.uint64)
            if len(filled):
                short = (sets >> np.uint64(32)).astype(np.uint32)
                for k in range(TOKENS):
                    turned = short * _ODD[k]
                    turned ^= turned >> np.uint32(15)
                    turned *= _ODD[-1 - k]
                    tokens[filled, k] = np.minimum.reduceat(turned, at[filled])
                sums[0, filled] = np.add.reduceat(mix64(sets + np.uint64(1)), at[filled])
                sums[1, filled] = np.add.reduceat(mix64(sets ^ np.uint64(0xA5A5A5A5)), at[filled])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array(np.diff(at)),
                    _signed(sums[0]),
                    _signed(sums[1]),
                    _binary(tokens.ravel(), np.arange(len(part) + 1) * TOKENS),
                    _binary(tokens.astype(np.uint8).ravel(), np.arange(len(part) + 1) * TOKENS),
                ],
                ["doc_id", "text_key", "n_shingles", "digest_a", "digest_b", "tokens", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets, at = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("id"), _binary(sets, at)], ["id", "set"])


def _token(position: Column) -> Column:
    return F.substring(F.col("tokens"), position * 4 + 1, F.lit(4))


def _branch(members: DataFrame) -> DataFrame:
    """Children of each node: one or two token positions chosen by the node itself (4/3 on average)."""
    choice = F.xxhash64("node")
    position = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(TOKENS)).cast("int")
    second = F.pmod(position + 1 + F.pmod(F.xxhash64("node", F.lit(2)), F.lit(TOKENS - 1)), F.lit(TOKENS)).cast("int")
    chosen = F.when(F.pmod(choice, F.lit(3)) == 0, F.array(position, second)).otherwise(F.array(position))
    return members.withColumn("position", F.explode(chosen)).select(F.xxhash64("node", "position", _token(F.col("position"))).alias("node"), "id")


def _node(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, groups = table.column("id").to_numpy(), table.column("component").to_numpy()
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), TOKENS)
    order = np.argsort(ids)
    return ids[order], groups[order], sketches[order]


def _closest(table: pa.Table) -> pa.Table:
    """Each member of a node with the other member whose signature is closest, if it is close enough."""
    ids, _, sketches = _node(table)
    best, partner = np.zeros(len(ids)), np.zeros(len(ids), dtype=np.int64)
    for i in range(1, len(ids)):
        alike = (sketches[:i] == sketches[i]).mean(axis=1)
        partner[i] = np.argmax(alike)
        best[i] = alike[partner[i]]
        closer = np.flatnonzero(alike > best[:i])
        best[closer], partner[closer] = alike[closer], i
    close = best >= LEAST_ESTIMATE
    return pa.table({"a": ids[close], "b": ids[partner[close]]})


def _unsettled(table: pa.Table) -> pa.Table:
    """Groups of members that look similar although their components differ.

    A group is named by its members, so the same group found in several trees is one.
    """
    ids, groups, sketches = _node(table)
    label = np.full(len(ids), -1)
    for i in range(1, len(ids)):
        alike = (sketches[:i] == sketches[i]).mean(axis=1) >= LEAST_ESTIMATE
        found = np.flatnonzero(alike & (groups[:i] != groups[i]))
        if len(found):
            joined = np.unique(label[found])
            label[np.isin(label, joined[joined >= 0])] = i
            label[found] = label[i] = i
    inside = label >= 0
    ids, label = ids[inside], label[inside]
    names, which = np.unique(label, return_inverse=True)
    content = np.zeros(len(names), dtype=np.uint64)
    np.add.at(content, which, mix64(ids.astype(np.uint64) + np.uint64(1)))
    return pa.table({"node": content[which].view(np.int64), "id": ids})


def _compare_sets(table: pa.Table) -> pa.Table:
    """Links between components inside one group, by comparing all full sets. At most one link fewer than members."""
    ids, groups = table.column("id").to_numpy(), table.column("component").to_numpy().copy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("set").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    names, which = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(sizes)])
    own = np.zeros(len(names), dtype=np.int64)
    links = []
    for i in range(1, len(ids)):
        mine = which[at[i] : at[i + 1]]
        own[mine] = 1
        both = np.add.reduceat(own[which[: at[i]]], at[:i])
        own[mine] = 0
        for j in np.flatnonzero((100 * both >= LEAST_PERCENT * (sizes[:i] + sizes[i] - both)) & (groups[:i] != groups[i])).tolist():
            if groups[j] != groups[i]:
                links.append((int(ids[j]), int(ids[i])))
                groups[groups == groups[j]] = groups[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def connect(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: ``id, component``. Links are rows ``a, b``.

    Every round links each id's neighbours to the smallest of them, first the larger ones and
    then the smaller ones, until every component is a star. A hub's links are pre-aggregated
    minima and an equi-join, which Spark can split.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        found = stage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        # In a forest of stars, no id has two links or is both a member and a centre.
        roles = found.select(F.col("a").alias("id"), F.lit(2).alias("role")).unionByName(found.select(F.col("b").alias("id"), F.lit(1).alias("role")).distinct())
        edges = found
        if roles.groupBy("id").agg(F.sum("role").alias("role")).filter("role > 2").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )


def _shared(table_a: pa.Array, table_b: pa.Array) -> np.ndarray:
    return np.array(
        [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)) for a, b in zip(table_a.to_pylist(), table_b.to_pylist())],
        dtype=np.int64,
    )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = _shared(batch.column("set_a"), batch.column("set_b"))
        sizes = [np.diff(flat_sizes(batch.column(c))) // 8 for c in ("set_a", "set_b")]
        keep = pa.array(100 * both >= LEAST_PERCENT * (sizes[0] + sizes[1] - both))
        yield batch.select(["a", "b"]).filter(keep)


def flat_sizes(column: pa.Array) -> np.ndarray:
    """Byte offsets of a binary column."""
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)


class _Join:
    """One similarity join: a document of each class and the links found so far."""

    def __init__(self, documents: DataFrame, named: DataFrame):
        self.documents, self.named, self.links = documents, named, []
        self.components: DataFrame | None = None

    def unjoined(self, nodes: DataFrame) -> DataFrame:
        """Rows of the nodes with their component, without nodes that are one component."""
        if self.components is None:
            return nodes.withColumn("component", F.col("id"))
        known = nodes.join(self.components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = known.groupBy("node").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
        return known.join(mixed.select("node"), "node", "left_semi")

    def sets_of(self, pairs: DataFrame) -> DataFrame:
        """Full shingle sets of all classes named in the pairs."""
        wanted = self.named.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
        rows = self.documents.join(wanted, ["doc_id", "text_key"]).select("id", "text")
        return stage(rows.mapInArrow(_sets, "id long, set binary").dropDuplicates(["id"]))

    def add(self, links: DataFrame) -> None:
        """Take in confirmed links and renew the components."""
        self.links.append(stage(links))
        every = self.links[0]
        for more in self.links[1:]:
            every = every.unionByName(more)
        self.components = connect(every)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("set").alias(f"set_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
    return both.mapInArrow(_confirm, "a long, b long")


def _sized(nodes: DataFrame) -> DataFrame:
    """Nodes with two members at least, with their size."""
    return stage(nodes.join(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "node"))


def text_key() -> Column:
    """Tells rows that repeat an id apart by their text."""
    return F.xxhash64(F.col("text").cast("string"))


def similarity_components(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row of documents with ``doc_id, text``.

    Texts are similar if at least 75 % of the union of their shingles is common to both. A text
    under five words is one shingle; a null text or one without words has none and is similar
    to nothing. A component is named by its smallest id, and one id and text of it is kept. Different
    texts under one id are separate documents, each in the component of its own text. Rows without
    an id join only the component of an equal text, and are kept.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), text_key().alias("text_key"))
    signed = stage(documents.mapInArrow(_signatures, "doc_id long, text_key long, n_shingles long, digest_a long, digest_b long, tokens binary, sketch binary"))
    digest = ["digest_a", "digest_b", "n_shingles"]
    least = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key")))
    same_set = stage(signed.filter("n_shingles > 0").groupBy(*digest).agg(least.alias("least")).withColumn("id", F.monotonically_increasing_id()))
    named = same_set.filter("least is not null").select("id", "least.*")
    classes = stage(signed.join(named, ["doc_id", "text_key"]).select("id", "tokens", "sketch").dropDuplicates(["id"]))
    join = _Join(documents, named)

    roots = F.explode(F.array(*[F.lit(t) for t in range(TREES)]))
    nodes = _sized(_branch(classes.withColumn("tree", roots).withColumn("node", F.xxhash64("tree"))))
    small = [nodes.filter(F.col("size") <= SMALL_NODE)]
    level = 0
    while not (large := nodes.filter(F.col("size") > SMALL_NODE).select("node", "id")).isEmpty():
        level += 1
        if level > SPLIT_LEVELS:  # a node that doesn't part holds near copies: join them through one of them
            hubs = large.groupBy("node").agg(F.min("id").alias("b"))
            star = stage(large.join(hubs, "node").filter("id != b").select(F.col("id").alias("a"), "b").distinct())
            join.add(_confirmed(star, join.sets_of(star)))
            large = join.unjoined(large)
        nodes = _sized(_branch(large.select("node", "id").join(classes.select("id", "tokens"), "id")))
        small.append(nodes.filter(F.col("size") <= SMALL_NODE))
    leaves = small[0]
    for more in small[1:]:
        leaves = leaves.unionByName(more)
    sketches = classes.select("id", "sketch")
    members = join.unjoined(leaves.select("node", "id")).join(sketches, "id").select("node", "id", "component", "sketch")
    pairs = members.groupBy("node").applyInArrow(_closest, "a long, b long")
    pairs = stage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    sets = join.sets_of(pairs)
    join.add(_confirmed(pairs, sets))
    partnered = sets.select("id")  # no other class has a similar partner in any node
    members = join.unjoined(leaves.select("node", "id").join(partnered, "id", "left_semi")).join(sketches, "id")
    groups = members.select("node", "id", "component", "sketch").groupBy("node").applyInArrow(_unsettled, "node long, id long").distinct()
    compared = groups.join(join.components, "id", "left").withColumn("component", F.coalesce("component", "id")).join(sets, "id")
    join.add(compared.select("node", "id", "component", "set").groupBy("node").applyInArrow(_compare_sets, "a long, b long"))

    grouped = same_set.join(join.components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = grouped.groupBy("component").agg(F.min("least").alias("first"))
    grouped = stage(grouped.join(first, "component").select(*digest, "first"))
    found = signed.select("doc_id", "text_key", *digest).join(grouped, digest, "left")
    kept = F.col("doc_id").isNull() | F.col("first").isNull() | (F.struct("doc_id", "text_key") == F.col("first"))
    return found.select("doc_id", "text_key", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), kept.alias("kept"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return similarity_components(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key")
