"""Document quality by weak supervision: rules vote or abstain, and a model learns how far to trust each.

Every rule compares one measure of a text with two bounds and votes "good" (1), "bad" (-1)
or abstains (0). Expectation-maximisation over the counts of vote patterns estimates how
often each rule gives each vote on good and on bad documents, without labels. A document's
posterior probability of being good then decides, in place of "all rules must pass".

All work is DataFrame expressions. The measures are computed once per document; the model
only ever sees the vote patterns, of which there are at most 3 ** (number of rules).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.session import stage

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
ROUNDS = 12
MIN_WORDS = 50
STRONGEST = 3.0


@dataclass(frozen=True)
class Rule:
    """Votes good at or below ``good``, bad at or above ``bad``, and abstains between."""

    name: str
    measure: str
    good: float
    bad: float


RULES = (
    Rule("symbols", "n_symbols / greatest(word_chars, 1)", 0.01, 0.08),
    Rule("symbol_words", "n_symbol_runs / greatest(n_words, 1)", 0.02, 0.25),
    Rule("capitals", "n_capitals / greatest(n_letters, 1)", 0.15, 0.5),
    Rule("exclamations", "n_exclamations / greatest(n_words, 1)", 0.02, 0.25),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", 0.1, 0.4),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.05, 0.3),
    Rule("word_length", "abs(ln(greatest(word_chars, 1) / greatest(n_words, 1) / 6))", 0.7, 1.2),
)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column, size: int = 3) -> Column:
    """Words covered by a ``size``-word window that stands more than once in the text."""
    last = F.size(words) - size
    windows = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("h"), i.alias("i")),
    )
    return F.when(last >= 1, windows)


def text_measures(documents: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of ``text`` (null counts as empty); other columns stay."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    count = lambda characters: (F.length(text) - F.length(_without(text, characters))).cast("long")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(_without(x, SPACE)) > 0)
    counted = documents.withColumns(
        {
            "_words": F.filter(F.split(F.translate(text, SPACE[1:], " " * 5), " "), lambda w: w != ""),
            "_lines": lines,
            "word_chars": F.length(_without(text, SPACE)).cast("long"),
            "n_symbols": count(SYMBOLS),
            "n_symbol_runs": F.regexp_count(text, F.lit(r"[#*$%&|<>]+")).cast("long"),
            "n_capitals": count(capitals),
            "n_letters": count(capitals + capitals.lower()),
            "n_exclamations": count("!"),
        }
    )
    windows = counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": _repeated_words(F.col("_words")),
        }
    )
    # Only a text with equal windows is sorted to find which ones they are.
    hashes = F.col("_windows.h")
    repeated = windows.withColumn("_sorted", F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array("_windows")))
    at = lambda i: F.get(F.col("_sorted"), i)["h"]
    starts = repeated.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter(F.col("_sorted"), lambda x, i: (x["h"] == at(i - 1)) | (x["h"] == at(i + 1))),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - s, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_windows", "_sorted", "_starts"
    )


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of the rules' votes on a row of measures; a text without words gets no vote."""
    return F.array(
        *[
            F.when(F.col("n_words") == 0, 0)
            .when(F.expr(r.measure) <= r.good, 1)
            .when(F.expr(r.measure) >= r.bad, -1)
            .otherwise(0)
            .cast("int")
            for r in rules
        ]
    )


def _posterior(model: dict, n_rules: int) -> Column:
    """Probability that a document with these ``votes`` is good."""
    table = F.array(*[F.array(*[F.lit(float(x)) for x in row]) for row in model["log_odds"]])
    terms = [F.element_at(table[j], F.col("votes")[j] + 2) for j in range(n_rules)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(model["prior"])))))


def fit_votes(voted: DataFrame, n_rules: int = len(RULES), rounds: int = ROUNDS) -> dict:
    """Estimate the prior log-odds of "good" and each vote's log-odds by expectation-maximisation.

    Starts from rules that are right most of the time. The estimates are smoothed, and a
    "bad" vote never speaks for a document nor a "good" vote against it, so a corpus without
    bad documents, or an empty one, leaves every document without a bad vote accepted. Votes are
    bounded by ``STRONGEST``, since rules overlap: one bad vote alone doesn't outweigh the rest.
    """
    from math import log

    patterns = stage(voted.groupBy("votes").count())
    model = {"prior": log(4), "log_odds": [[-2.0, 0.0, 0.5]] * n_rules}
    for _ in range(rounds):
        scored = patterns.withColumn("good", _posterior(model, n_rules))
        sums = [F.sum(F.col("count") * F.col("good")), F.sum(F.col("count") * (1 - F.col("good")))]
        for j in range(n_rules):
            for vote in (-1, 0, 1):
                hit = F.when(F.col("votes")[j] == vote, F.col("count")).otherwise(0)
                sums += [F.sum(hit * F.col("good")), F.sum(hit * (1 - F.col("good")))]
        good, bad, *cells = [float(x or 0) for x in scored.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()]
        odds = []
        for j in range(n_rules):
            row = []
            for k, (seed_good, seed_bad) in enumerate(((0.1, 2.0), (1.0, 1.0), (2.0, 1.0))):
                g, b = cells[6 * j + 2 * k : 6 * j + 2 * k + 2]
                row.append(log((g + seed_good) / (good + 3.1) * (bad + 4.0) / (b + seed_bad)))
            odds.append([min(max(row[0], -STRONGEST), 0.0), min(max(row[1], -0.5), 0.5), min(max(row[2], 0.0), STRONGEST)])
        model = {"prior": max(log((good + 4) / (bad + 1)), 0.0), "log_odds": odds}
    return model


def judge(measured: DataFrame, model: dict | None = None) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior) and ``kept`` to rows that hold the measures.

    A text under 50 words, or with over half of its words in repeated windows, fails outright.
    The rows are read twice: to fit the model (unless one is given) and to apply it.
    """
    voted = measured.withColumn("votes", votes())
    model = model or fit_votes(voted)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        voted.withColumn("base_failed", failed)
        .withColumn("quality", _posterior(model, len(RULES)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures, posterior and verdict for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    measured = stage(text_measures(documents).drop("text"))
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", "votes"
    )
