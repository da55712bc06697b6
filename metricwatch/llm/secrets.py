"""Credentials in text, told apart from copied examples by how many owners hold the same value.

Patterns find candidate spans in every document. Hashes of their values are then counted
over the whole corpus by distinct repository and owner: a value that many owners hold is a
copied example, one that few hold looks like somebody's live credential. Long mixed tokens
without a telling name count as secrets only when they look live in that sense.

All work is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.session import stage

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Whole tokens only, each matched once: the look-behind comes first, and nothing is given back.
MIXED = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+"
MIXED_CLASSES = ("[0-9]", "[a-z]", "[A-Z]")
KINDS = ("assign", "access", "hex", "mixed")
EXAMPLE_OWNERS = 5
REDACTED = "[secret]"


def pattern_spans(text: Column, pattern: str, kind: int, value_group: int = 0, least: int = 1, classes: tuple[str, ...] = ()) -> Column:
    """Every leftmost non-overlapping match as ``start, kind, end, value`` (code points, value hashed).

    Matches whose ``value_group`` is shorter than ``least`` or lacks one of the ``classes`` are dropped but still use up their text.
    """
    gaps = F.split(text, pattern, -1)
    size = lambda value: reduce(lambda n, c: F.when(value.rlike(c), n).otherwise(0), classes, F.length(value))
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)),
        lambda match, value: F.struct(F.length(match).alias("size"), size(value).alias("value_size"), F.xxhash64(value).alias("value")),
    )
    spans = "array<struct<start:int,kind:int,end:int,value:bigint>>"
    measured = F.zip_with(F.transform(gaps, F.length), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["match"]["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["match"]["value"].alias("value"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(x["match"]["value_size"] >= least, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    matches = F.aggregate(measured, zero, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), matches).otherwise(F.array().cast(spans))


def find_candidates(documents: DataFrame) -> DataFrame:
    """Null text counts as empty. Add ``base`` (named patterns) and ``mixed`` (long mixed tokens outside them) to every row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.withColumn(
        "base",
        F.sort_array(
            F.concat(
                pattern_spans(text, ASSIGN, 0, value_group=2, least=6),
                pattern_spans(text, ACCESS, 1),
                pattern_spans(text, HEX, 2),
            )
        ),
    ).withColumn("mixed", pattern_spans(text, MIXED, 3, classes=MIXED_CLASSES))
    apart = lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    return found.withColumn("mixed", F.filter("mixed", apart))


def ownership(candidates: DataFrame, repository: str, owner: str) -> DataFrame:
    """For each candidate value, in how many distinct repositories and by how many owners it stands."""
    values = candidates.select(
        F.explode(F.array_distinct(F.concat("base.value", "mixed.value"))).alias("value"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
    )
    per_owner = values.distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    return per_owner.groupBy("value").agg(F.sum("n").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners"))


def scan(candidates: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Turn the candidates of every row into ``secrets`` (all spans, in order) and ``live`` (those that few owners hold).

    ``base`` and the other columns stay. A null owner counts as one owner; repeated rows each
    get their spans.
    """
    row, names = "_row_of_scan", [c for c in candidates.columns if c not in ("base", "mixed", "secrets", "live")]
    found = stage(candidates.withColumn(row, F.monotonically_increasing_id()))
    some = F.size("base") + F.size("mixed") > 0
    candidates = found.filter(some)
    owners = ownership(candidates, repository, owner)
    spans = candidates.select(row, F.explode(F.concat("base", "mixed")).alias("span"))
    copied = (
        spans.withColumn("value", F.col("span.value"))
        .join(owners.filter(F.col("n_owners") >= example_owners), "value")
        .groupBy(row)
        .agg(F.collect_set("value").alias("_copied"))
    )
    judged = candidates.join(copied, row, "left").withColumn("_copied", F.coalesce("_copied", F.array().cast("array<bigint>")))
    live = lambda s: ~F.array_contains(F.col("_copied"), s["value"])
    with_spans = judged.withColumn("mixed", F.filter("mixed", live)).withColumn("secrets", F.sort_array(F.concat("base", "mixed")))
    return (
        with_spans.withColumn("live", F.filter("secrets", live))
        .select(*names, "base", "secrets", "live")
        .unionByName(found.filter(~some).select(*names, "base", F.col("base").alias("secrets"), F.col("base").alias("live")))
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every (possibly overlapping) span replaced by a marker; spans are in order of their start."""

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        piece = F.when(s["start"] >= done["at"], F.concat(kept, F.lit(REDACTED))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], piece).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)).otherwise(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of every document, and how many of them look live."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    found = find_candidates(documents).drop("text")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return scan(found).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
    )
