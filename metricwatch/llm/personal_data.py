"""Personal data in text: fixed patterns, and identifiers found by the contexts they stand in.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers. These seed
a bootstrap: the words before a seed form a context pattern, and other identifier-like strings
(those with a digit) in the same contexts are candidates. Patterns and strings score each other
for a few rounds, as two joins over their distinct pairs: a pattern is as good as the share of
its strings believed to be personal, a string as good as its best pattern. Strings found this way
bring in new patterns in the next round, as seeds do in the first. What high-confidence patterns
introduce is then reported too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.session import ship_package, stage

KINDS = ("email", "ip", "card", "phone", "context")
ROUNDS = 3
CONFIDENT = 0.8
LEAST_KNOWN = 3
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that starts inside a run of digits would have started with the run, hence the look-behind.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Words with a digit. A search starts only where a word does, and reads a word without digits once.
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every fixed-pattern match, in order."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
            last = match.end()
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _context(text: str, start: int) -> str:
    """The two words before a position, in lower case, as far as the 60 characters before it hold them.

    Nothing is taken across a line break: it stands in for each word that the line lacks.
    """
    while start and text[start - 1] in " \t":
        start -= 1
    begin = max(0, start - 60)
    _, line_break, before = text[begin:start].rpartition("\n")
    found = before.lower().split()[-2:]
    return " ".join([*["\n"] * (2 - len(found) if line_break or not begin else 0), *found])


def _value(found: str) -> str:
    """What stands for a string in counts: itself, or a digest if it is long."""
    return found if len(found) <= 100 else hashlib.sha256(found.encode()).hexdigest()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["base", "others"]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("context", pa.string()), ("value", pa.string())]))
    for batch in batches:
        columns: list[list] = [[], []]
        for text in batch.column("text"):
            text = text.as_py() or ""
            base = pattern_spans(text)
            describe = lambda s, k, e: {"start": s, "kind": k, "end": e, "context": _context(text, s), "value": _value(text[s:e])}
            columns[0].append([describe(*x) for x in base])
            others, k = [], 0
            for m in _TOKEN.finditer(text) if re.search("[0-9]", text) else ():
                start, end = m.span()
                while end > start and not text[end - 1].isalnum():
                    end -= 1
                while k < len(base) and base[k][2] <= start:
                    k += 1
                if end - start >= 5 and not any(s < end and start < e for s, _, e in base[max(0, k - 1) : k + 3]):
                    others.append(describe(start, 4, end))
            columns[1].append(others)
        kept = batch.select([c for c in batch.schema.names if c != "text"])
        yield pa.RecordBatch.from_arrays([*kept.columns, *[pa.array(c, spans) for c in columns]], [*kept.schema.names, *names])


def confident_contexts(scanned: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Contexts that introduce personal data with high confidence: ``context``.

    Only distinct pairs of context and string take part, so neither copies of a document nor a
    string repeated everywhere add weight.
    """
    occurrences = scanned.select(F.explode(F.concat("base", "others")).alias("x")).select("x.context", "x.value", (F.col("x.kind") < 4).alias("seed"))
    pairs = stage(occurrences.filter("context != ''").groupBy("context", "value").agg(F.max("seed").alias("seed")))
    belief = pairs.filter("seed").select("value", F.lit(1.0).alias("belief")).distinct()
    for _ in range(rounds):
        scored = pairs.join(_patterns(pairs, belief), "context", "left")
        found = scored.groupBy("value").agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("confidence"))).alias("belief"))
        belief = stage(found.filter("belief is not null"))
    return _patterns(pairs, belief).filter(F.col("confidence") >= CONFIDENT).select("context")


def _patterns(pairs: DataFrame, belief: DataFrame) -> DataFrame:
    """``context, confidence`` of all contexts that hold enough strings believed to be personal."""
    believed = F.coalesce("belief", F.lit(0.0))
    contexts = pairs.join(belief, "value", "left").groupBy("context").agg(
        (F.sum(believed) / (F.count(F.lit(1)) + 0.5)).alias("confidence"), F.count_if(believed >= CONFIDENT).alias("n")
    )
    return contexts.filter(F.col("n") >= LEAST_KNOWN).select("context", "confidence")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``base`` (fixed patterns) and ``spans`` (these and what contexts reveal), in order.

    A null text has none. Repeated rows each get their spans; other columns stay.
    """
    ship_package(documents.sparkSession)
    rest = [c for c in documents.columns if c not in ("text", "base", "others", "spans", "_row")]
    rows = documents.select(*rest, F.monotonically_increasing_id().alias("_row"), "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    span = "array<struct<start:int,kind:int,end:int,context:string,value:string>>"
    scanned = stage(rows.mapInArrow(_scan, f"{schema}, base {span}, others {span}"))
    candidates = scanned.select("_row", F.explode("others").alias("x")).withColumn("context", F.col("x.context"))
    added = candidates.join(confident_contexts(scanned), "context").groupBy("_row").agg(F.collect_list("x").alias("added"))
    return scanned.join(added, "_row", "left").select(
        *rest, "base", F.sort_array(F.concat("base", F.coalesce("added", F.array().cast(span)))).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-data spans of every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return found.select("doc_id", *[count(k) for k in range(4)], F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
