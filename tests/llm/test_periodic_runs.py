"""Periodic runs against an exhaustive search. All texts are made up for the test."""

import hashlib
import random
import re

from metricwatch.llm import periodic_runs

SCHEMA = "doc_id long, text string, n_runs string, start string"


def all_runs(x: list[str]) -> list[tuple[int, int, int]]:
    """Every run of 24 words and three periods at least, by trying all periods."""
    found = []
    for q in range(1, len(x) // 3 + 1):
        i = 0
        while i < len(x) - q:
            j = i
            while j < len(x) - q and x[j] == x[j + q]:
                j += 1
            n = j - i + q
            if n >= max(24, 3 * q) and not any(all(x[k] == x[k + r] for k in range(i, i + n - r)) for r in range(1, q)):
                found.append((i, n, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def longest_lyndon_word(x: list[int], i: int) -> int:
    end = next((k for k in range(i, len(x)) if x[k] == 0), len(x))
    return next((j for j in range(1, end - i + 1) if i + j == end or x[i + j : end] < x[i:end]), 0)


def looping_text(r: random.Random) -> str:
    parts: list[str] = []
    for _ in range(r.randint(0, 4)):
        letters = "ab" if r.random() < 0.4 else "abcdefghijklmnopqrstuvwxyz"
        block = [r.choice(letters) for _ in range(r.randint(1, 12))]
        parts += block * r.randint(1, 12) if r.random() < 0.6 else [r.choice(letters) for _ in range(r.randint(0, 30))]
    return r.choice([" ", "\n", " \t "]).join(parts[: len(parts) - r.randint(0, 3)])


def test_lyndon_lengths():
    r = random.Random(4)
    for _ in range(300):
        x = [r.randint(0, r.choice([2, 3, 5])) for _ in range(r.randint(0, 20))]
        assert periodic_runs.lyndon_lengths(x) == [longest_lyndon_word(x, i) for i in range(len(x))]


def test_runs_equal_exhaustive_search(spark):
    r = random.Random(5)
    texts = [None, "", " \n", "a " * 23, "a " * 24, "é b c " * 20, "x " * 60_000, *[looping_text(r) for _ in range(300)]]
    rows = [(i if i % 50 else None, t, "clash", None) for i, t in enumerate(texts)] + [(3, texts[4], None, None)]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, SCHEMA).coalesce(2)).collect()
    digests = periodic_runs.run_digests(spark.createDataFrame(rows, SCHEMA).coalesce(2)).collect()
    assert len(found) == len(digests) == len(rows)
    for (doc_id, text, *_), got, digest in zip(rows, found, digests):
        parts = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(parts), 1)] if len(parts) == 60_000 else all_runs(parts)
        assert (got.doc_id, got.n_runs, [tuple(x) for x in got.runs]) == (doc_id, len(runs), runs)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        rest = " ".join(w for k, w in enumerate(parts) if k not in dropped)
        assert bytes(got.collapsed).decode() == rest
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (got.start, got.length, got.period) == best
        assert got.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()


def test_no_rows(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
