"""Token alignment against a byte-by-byte comparison of both tokenizers' output. All texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from metricwatch.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, pairs string, row string"


class Plain:
    """Tokens of whole texts with their byte ranges, cut by nothing but the tokenizers."""

    def __init__(self):
        self.a, self.b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
        self.a.encode_special_tokens = True
        self.letters = token_alignment.byte_level_alphabet()

    def ranges(self, text: str | None) -> tuple[list, list]:
        if not text:
            return [], []
        encoded = self.a.encode(" " + text, add_special_tokens=False)
        first = [(i, bytes(self.letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
        second = []
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            second.append((i, bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()))
        if not b"".join(t for _, t in first) == b"".join(t for _, t in second) == (" " + text).encode():
            return [], []
        out = []
        for side in (first, second):
            at, placed = 0, []
            for i, t in side:
                placed.append((i, at, at + len(t)))
                at += len(t)
            out.append(placed)
        return out[0], out[1]


def grouped(a: list, b: list) -> str:
    common = sorted({e for *_, e in a} & {e for *_, e in b})
    parts = []
    for start, end in zip([0, *common], common):
        inside = lambda side: ",".join(str(i) for i, s, e in side if start <= s and e <= end)
        parts.append(f"{inside(a)}|{inside(b)}")
    return ";".join(parts)


def test_alignment_equals_byte_ranges(spark):
    r = random.Random(7)
    odd = ["é", "日本語", "𝒳", "<|endoftext|>", "<s>", "<0x41>", " ", " ", "\x00", "\n", "\t", "  ", "it's", "1234", "…", "naïve", "\x1f", "\u0085"]
    texts = [None, "", " ", "\n", " lead", "trail ", "a▁b", "x" * 3000, "the cat " * 4000]
    texts += ["".join(r.choice(odd) + r.choice(["", " ", " the ", "ing "]) for _ in range(r.randint(1, 12))) for _ in range(250)]
    rows = [(i if i != 8 else None, t, "clash", None) for i, t in enumerate(texts)] + [(20, texts[30], None, None)]
    plain = Plain()
    ranges = [plain.ranges(t) for _, t, *_ in rows]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] if len(a) < 2500 else [(i, j) for (i, *x), (j, *y) in zip(a, b) if x == y] for a, b in ranges]
    counts = Counter(x for some in links for x in some)
    highest: dict[int, int] = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    want = []
    for (doc_id, *_), (a, b), some in zip(rows, ranges, links):
        text = grouped(a, b) if len(a) < 2500 else ";".join(f"{i}|{j}" for i, j in some)
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        best = sum(counts[x] == highest[x[1]] for x in some)
        want.append((doc_id, len(a), len(b), text.count("|"), len(some), best, sum(counts[x] for x in some), digest))
    got = token_alignment.tokenizer_alignment(spark.createDataFrame(rows, SCHEMA), *FILES)
    key = lambda x: (x[0] is not None, x)
    assert sorted((tuple(x) for x in got.collect()), key=key) == sorted(want, key=key)
    assert sum(x[1] > 0 for x in want) > 150


def test_no_rows(spark):
    assert token_alignment.tokenizer_alignment(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
