"""The similarity join against a comparison of all pairs. All texts are made up for the test."""

import random
import re

import pytest

from metricwatch.llm import bitmap_join

SCHEMA = "doc_id long, text string, id string, tile string, band string"


def shingles(text: str | None) -> frozenset:
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(parts[i : i + 5]) for i in range(max(len(parts) - 4, 1))) if parts else frozenset()


def brute_force(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group)]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(4))
    texts = [None, "", "\n ", "two words", "Two  WORDS", "x " * 300]
    passage = [word() for _ in range(40)]
    for size in (6, 30, 90, 128, 150, 260, 300):
        text = [word() for _ in range(size)]
        for _ in range(9):  # each copy changes the last one a little, so that first and last differ much
            texts.append(" ".join(text))
            for _ in range(r.randint(0, 1 + size // 60)):
                text[r.randrange(size)] = word()
            text += [word() for _ in range(r.randint(0, size // 30))]
    texts += [" ".join([*passage, *[word() for _ in range(12)]]) for _ in range(40)]
    texts += [" ".join(texts[20].split()[:-k] or ["z"]) for k in range(1, 12)]
    found = [(i, t, "clash", None, "x") for i, t in enumerate(texts)]
    r.shuffle(found)
    return [*found, found[7], found[7], (None, texts[30], None, None, None), (None, "without an id " * 3, None, None, None)]


@pytest.mark.parametrize("tile_rows", [4000, 5])
def test_components_equal_all_pairs(spark, rows, monkeypatch, tile_rows):
    monkeypatch.setattr(bitmap_join, "TILE_ROWS", tile_rows)
    got = bitmap_join.similarity_join(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    key = lambda x: tuple(-1 if v is None else v for v in x)
    want = brute_force(rows)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert 30 < sum(a != c for a, _, c in want) < len(rows)


def test_no_rows(spark):
    assert bitmap_join.similarity_join(spark.createDataFrame([], SCHEMA)).count() == 0
