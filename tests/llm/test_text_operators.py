"""Each operator against a plain Python version, on small made-up texts with nulls, empty texts, repeats and clashing columns."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metricwatch.llm import (
    decontamination,
    language,
    lattice,
    likelihood,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_text,
    secrets,
    url_reputation,
)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, kept string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120).split()
    near = [*base[:60], "changed", *base[61:]]
    texts = [None, "", " \n\t", "short text", " ".join(base), " ".join(near), " ".join(base).upper(), prose(2, 300), "Éa b. " * 40, " ".join(base[:59]) + " x"]
    found = [(i, t, "en", f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return [*found, found[4], (None, " ".join(base), None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_text_measures(documents, rows):
    got = quality_rules.judge(quality_rules.text_measures(documents)).collect()
    assert len(got) == len(rows)
    for x in got:
        words = re.findall(WORD, x.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in (i, i + 1, i + 2)}
        assert (x.n_words, x.word_chars, x.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert x.kept == (not x.base_failed) or x.quality < 0.5


def test_near_duplicates(documents, rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(WORD, (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    alike = lambda a, b: bool(a & b) and 100 * len(a & b) >= 75 * len(a | b)
    ids = [i for i in sets if i is not None]
    component = {i: i for i in ids}
    for _ in ids:
        component = {i: min(component[j] for j in ids if i == j or alike(sets[i], sets[j])) for i in ids}
    got = near_duplicates.similarity_components(documents).collect()
    assert len(got) == len(rows)
    assert all((x.n_shingles, x.component_id) == (len(sets[x.doc_id]), component[x.doc_id]) for x in got if x.doc_id is not None)
    assert near_duplicates.similarity_components(documents.limit(0)).count() == 0


def test_different_texts_under_one_id(spark):
    a, b = prose(31, 100), prose(32, 100)
    rows = [(1, a), (1, b), (1, b), (5, b + " more"), (6, a + " more"), (7, prose(33, 50)), (7, prose(34, 50))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.similarity_components(documents).collect()
    assert sorted((x.doc_id, x.component_id, x.kept) for x in got) == [(1, 1, True)] * 3 + [(5, 1, False), (6, 1, False)] + [(7, 7, True)] * 2
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted(map(tuple, kept)) == sorted([rows[0], rows[1], rows[5], rows[6]])


def test_low_estimates_are_compared():
    tokens = np.zeros((2, near_duplicates.TOKENS), dtype=np.uint8)
    tokens[1, :44] = 1  # 52 of 96 alike, as happens to a few pairs at similarity 0.75
    node = pa.table({"id": [3, 8], "component": [3, 8], "sketch": [x.tobytes() for x in tokens]})
    assert near_duplicates._closest(node).to_pylist()[0] == {"a": 3, "b": 8}
    assert near_duplicates._unsettled(node).column("id").to_pylist() == [3, 8]


def test_repeated_passages(documents, rows):
    first, marks = {}, []
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for i, text, *_ in ordered:
        data = (text or "").encode()
        mark = bytearray(len(data))
        for k in range(len(data) - 49):
            seen = first.setdefault(data[k : k + 50], i)
            if seen != i:
                mark[k : k + 50] = b"\1" * 50
        marks.append((i is None, i or 0, sum(mark), hashlib.sha256(bytes(b for b, m in zip(data, mark) if not m)).hexdigest()))
    got = repeated_text.remove_repeats(documents).collect()
    assert sorted((x.doc_id is None, x.doc_id or 0, x.n_removed, x.kept_sha256) for x in got) == sorted(marks)


def test_packing_is_gapless_and_exact(documents, rows):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(TOKENIZER)
    got = packing.pack(packing.token_pieces(documents, TOKENIZER, 64), 2, 64).collect()
    places = {}
    for x in got:
        places.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    for i, text, *_ in rows[:10]:
        pieces = sorted({(x.start, x.ids) for x in got if x.doc_id == i})
        ids = np.frombuffer(b"".join(bytes(p) for _, p in pieces), "<u4").tolist()
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]


def test_rows_without_id_are_packed_in_all_groups(spark):
    pieces = spark.range(400).selectExpr("cast(null as long) as doc_id", "id as document", "0 as piece", "0L as start", "5L as length")
    groups = [x.sequence_id >> 32 for x in packing.pack(pieces, 4, 64).collect()]
    assert len(groups) == 400 and all(60 < groups.count(g) < 140 for g in range(4))


def test_secrets(spark):
    # Made-up credentials: one held by six owners, one by a single owner.
    live, copied = "Zk3" + "aB9" * 8, "AKIA" + "Q7" * 8
    rows = [(i, f"key {copied} é", f"s{i}") for i in range(6)] + [(9, f"𝒳 {live} password='hunter22'", "s1"), (10, None, None)]
    found = secrets.scan(secrets.find_candidates(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    got = {x.doc_id: x for x in found.select("doc_id", secrets.span_list(F.col("secrets")).alias("s"), secrets.redact(F.col("text"), F.col("live")).alias("t")).collect()}
    assert got[0].s == "access:4:24" and got[0].t == rows[0][1]
    assert got[9].s == f"mixed:2:{2 + len(live)},assign:{3 + len(live)}:{3 + len(live) + 18}"
    assert got[9].t == "𝒳 [secret] [secret]'" and got[10].s == ""


def test_url_rules_and_reputation(spark):
    urls = ["http://A.com/x?y", "https://www.example.com/en/1", "http://sub.example.com/en/", "http://b.net/es/#a", "http://bad.org/1", "http://good.org/", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", False)] * 30 + [("good.org", True)] * 90, "host string, good boolean")
    got = [(x.host, x.rule, x.verdict) for x in url_reputation.judge_pages(pages, outcomes).orderBy("page_id").collect()]
    assert got == [
        ("a.com", "com/", "allow"), ("www.example.com", "www.example.com/en/", "allow"), ("sub.example.com", "example.com/en/", "block"),
        ("b.net", "net/es/", "block"), ("bad.org", None, "block"), ("good.org", None, "allow"), ("", None, "allow"), ("", None, "allow"),
    ]


def test_personal_data_patterns():
    # Made-up addresses and numbers.
    text = "a@b a@b.c@d.e.f 1.2.3.4.5.6.7.8 256.1.1.1 x 4111 1111-1111 1111 +1 (555) 010-0000-"
    got = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)]
    assert got == [("email", "a@b.c"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-0000")]


def test_contexts_reveal_unseen_identifiers(spark):
    # Made-up people: known addresses teach the context that also introduces account numbers.
    rows = [(i, f"write to account holder u{i}@mail.example now") for i in range(40)] + [(99, "the account holder ZX-4471 left"), (100, None)]
    got = {x.doc_id: x.s for x in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", personal_data.span_list(F.col("spans")).alias("s")).collect()}
    assert got[99] == "context:19:26" and got[100] == "" and got[3].startswith("email:")


def test_one_label_and_line_start_are_contexts(spark):
    # Made-up people: a label alone on its line, and lines that start with the identifier.
    rows = [(i, f"hello\nContact: u{i}@mail.example\nv{i}@mail.example") for i in range(40)]
    rows += [(98, "Contact: QX-99817"), (99, "some words\nZX-44710 left")]
    got = {x.doc_id: x.s for x in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", personal_data.span_list(F.col("spans")).alias("s")).collect()}
    assert got[98] == "context:9:17" and got[99] == "context:11:19"


def test_found_identifiers_reveal_new_contexts(spark):
    # Made-up people: account numbers found beside addresses also stand in a context without any address.
    rows = [(i, f"the account holder u{i}@mail.example wrote") for i in range(60)]
    rows += [(100 + i, f"the account holder ZX-4471{i} wrote") for i in range(8)] + [(200 + i, f"see passport number ZX-4471{i} here") for i in range(8)]
    rows += [(300, "see passport number QQ-90817 here"), (301, "see the chapter QQ-90818 here")]
    got = {x.doc_id: x.s for x in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", personal_data.span_list(F.col("spans")).alias("s")).collect()}
    assert got[300] == "context:20:28" and got[301] == ""


def test_benchmark_leaks(spark):
    items = [(i, prose(100 + i, 30), prose(200 + i, 4)) for i in range(40)] + [(40, None, "")]
    leaked = prose(5, 200) + " " + items[7][1].upper() + "\n" + items[7][2] + " " + prose(6, 200)
    documents = spark.createDataFrame([(1, leaked), (2, prose(7, 500)), (3, items[3][1][:60]), (4, None)], "doc_id long, text string")
    found = decontamination.with_leaks(documents, spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {x.doc_id: [y.item_id for y in x.leaks] for x in found.collect()} == {1: [7], 2: [], 3: [], 4: []}


def test_long_benchmark_items_are_found(spark):
    items = spark.createDataFrame([(1, prose(11, 400), prose(12, 5)), (2, prose(13, 300), prose(14, 5))], "item_id long, question string, answer string")
    copy, half = f"{prose(15, 150)} {prose(11, 400)} {prose(12, 5)} {prose(16, 90)}", prose(13, 150)
    found = decontamination.with_leaks(spark.createDataFrame([(1, copy), (2, half)], "doc_id long, text string"), items).collect()
    assert {x.doc_id: [(y.item_id, y.overlap) for y in x.leaks] for x in found} == {1: [(1, 1.0)], 2: []}


def test_lattice_sums_over_all_segmentations():
    pieces, weights = ["▁".encode(), b"a", b"b", b"ab", "▁a".encode()], np.array([1.0, 2, 3, 4, 5])
    p = weights / weights.sum() * (1 - lattice.STRAY)
    raw = np.frombuffer(b"ab", np.uint8)
    got = np.exp(lattice.Lattice(pieces, weights).score_spans(raw, np.array([0]), np.array([2]))[0, 0])
    assert got == pytest.approx(p[0] * p[1] * p[2] + p[0] * p[3] + p[4] * p[2], rel=1e-3)


def test_lattice_keeps_long_pieces_and_long_words():
    pieces, weights = lattice.vocabulary(lattice.default_vocabulary())
    model = lattice.Lattice(pieces, weights)
    chance = {p: x for p, x in zip(pieces, model.logp[:, 0])}
    texts = ["through", "because", "которые", "internationalization", "中文没有空格的文本" * 12, "abc-" * 90]
    raw = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in texts])
    got = model.score_spans(raw, np.concatenate([[0], ends[:-1]]), ends)[:, 0]
    for text, score in zip(texts, got):
        word = lattice.MARK + text.encode()
        total = [0.0]
        for end in range(1, len(word) + 1):
            ways = [total[a] + chance[word[a:end]] for a in range(end) if word[a:end] in chance]
            total.append(np.logaddexp.reduce([total[-1] + np.log(lattice.STRAY / 256), *ways]))
        assert score == pytest.approx(total[-1], rel=1e-9)
    assert "▁through".encode() in chance


def test_language_and_likelihood(spark):
    texts = {"en": "the cat sat on the mat with that thing", "de": "der hund und die katze ist nicht schön"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 6)), lang) for i in range(40) for lang, t in texts.items()]
    documents = spark.createDataFrame([*rows, (90, None, "en"), (91, "123", None)], "doc_id long, text string, lang string")
    got = language.predict_languages(documents, *language.fit_languages(documents, lattice.default_vocabulary())).collect()
    assert all(x.lang_pred == x.lang for x in got if x.doc_id < 90) and {x.lang_pred for x in got if x.doc_id >= 90} == {"und"}
    scored = likelihood.score_documents(documents, F.col("doc_id") < 30, lattice.default_vocabulary()).collect()
    assert len(scored) == len(rows) + 2 and all(x.score < 0 and x.base_score < 0 for x in scored)
    assert {x.doc_id: x.n_tokens for x in scored if x.doc_id >= 90} == {90: 1, 91: 2}


def test_languages_with_few_distinct_texts_are_learned(spark):
    texts = {"en": "the cat sat on the mat", "de": "der hund und die katze", "fr": "le chat est dans la maison", "es": "el perro come en la casa"}
    copies = spark.createDataFrame([(t, lang) for lang, t in texts.items() for _ in range(200)], "text string, lang string")
    names, _ = language.fit_languages(copies, lattice.default_vocabulary(), per_language=5)
    assert names == sorted(texts)


def test_word_offsets_in_slices():
    texts = pa.array(["a  b", None, "", "c"])
    from metricwatch.llm.text_arrays import flat_bytes, words

    starts, ends, first = words(*flat_bytes(texts.slice(0, 4)))
    assert (starts.tolist(), ends.tolist(), first.tolist()) == ([0, 3, 4], [1, 4, 5], [0, 2, 2, 2, 3])
