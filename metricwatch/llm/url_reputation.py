"""Allow or block web pages by host reputation, with fixed rules taking precedence.

Pages with a known outcome give each host a count of good and bad pages. Most hosts have few
or none, so a host's rate of good pages is shrunk towards that of its registered domain, the
domain's towards its suffix, and the suffix's towards all pages, each through a beta prior.
The prior's strength is estimated from how much the rates at that level differ. A page is
blocked when the lower posterior bound of its host is under a threshold.

All work is DataFrame expressions. Outcomes are counted before hosts are joined, so a host
with a third of all pages is one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_GOOD = 0.5
DEVIATIONS = 1.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as ``rule, verdict``, or null.

    A rule names a host, which stands for its subdomains too, and the beginning of a path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrink(counts: DataFrame, level: str, parent: DataFrame | None, up: str | None) -> DataFrame:
    """Posterior ``rate`` and ``weight`` of each ``level``, with a beta prior around its parent's rate."""
    own = counts.groupBy(level, *([up] if up else [])).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    if parent is None:
        total = counts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
        own = own.withColumn("prior", F.lit(((total["good"] or 0) + 1.0) / ((total["n"] or 0) + 2.0)))
    else:
        own = own.join(parent.select(up, F.col("rate").alias("prior")), up)
    # Method of moments: how far rates spread beyond what their page counts explain.
    spread = own.agg(
        F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2)).alias("seen"),
        F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))).alias("chance"),
        F.sum(F.col("n") * (F.col("n") - 1) * F.col("prior") * (1 - F.col("prior"))).alias("pairs"),
    ).first()
    pairs = spread["pairs"] or 0.0
    alike = min(max(((spread["seen"] or 0.0) - (spread["chance"] or 0.0)) / pairs, 0.001), 0.5) if pairs > 0 else 0.1
    strength = 1 / alike - 1
    return own.withColumn("weight", F.col("n") + strength).withColumn(
        "rate", (F.col("good") + strength * F.col("prior")) / F.col("weight")
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages of each host, with its lower bound, from ``host, good`` (boolean or null).

    Returns ``host, n, rate, bound``. Hosts without outcomes get their domain's rate.
    """
    labels = F.split("host", r"\.")
    counts = (
        outcomes.groupBy("host")
        .agg(F.count_if("good").alias("good"), F.count("good").alias("n"))
        .withColumn("suffix", F.element_at(labels, -1))
        .withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), "."))
    )
    suffixes = _shrink(counts, "suffix", None, None)
    domains = _shrink(counts, "domain", suffixes, "suffix")
    hosts = _shrink(counts, "host", domains, "domain")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return hosts.select("host", "n", "rate", (F.col("rate") - DEVIATIONS * deviation).alias("bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add ``host, path, rule, verdict, reputation`` to pages with a ``url``.

    ``outcomes`` holds ``host, good``. Pages of hosts without any outcome row, as of an empty
    outcome table, are allowed unless a rule says otherwise.
    """
    host, path = url_parts(F.col("url"))
    found = pages.drop("host", "path", "rule", "verdict", "reputation").withColumns({"host": host, "path": path})
    known = host_reputation(outcomes).select("host", F.col("bound").alias("reputation"))
    judged = found.join(known, "host", "left").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("reputation") < LEAST_GOOD, "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", own)}).drop("_rule")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page. A page's outcome is the quality label of the document its url numbers."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    host, path = url_parts(F.col("url"))
    number = F.regexp_extract(path, r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    labelled = pages.select(host.alias("host"), F.when(number != "", number).cast("long").alias("doc_id"))
    outcomes = labelled.join(labels, "doc_id", "left").select("host", (F.col("quality") == 1).alias("good"))
    return judge_pages(pages, outcomes).select("page_id", "host", "path", "rule", "verdict", "reputation")
