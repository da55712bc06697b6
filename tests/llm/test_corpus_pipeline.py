"""The stages one after the other on made-up rows: what each keeps, and that odd rows pass."""

import random

import corpus_pipeline
from metricwatch.session import stage


def test_stages_keep_clean_documents(spark, tmp_path):
    words = lambda seed, n: " ".join("".join(random.Random(seed * 999 + i).choices("etaoinsr", k=5)) for i in range(n)) + "."
    clean = [words(s, 90) for s in range(12)]
    item = words(50, 30)
    rows = [(i, t, "en", f"s{i}", len(t)) for i, t in enumerate(clean)]
    rows += [(20, clean[0] + " more", "en", "s1", 1), (21, " ".join(["***"] * 80), None, None, None), (22, clean[1] + " " + item, "en", "s", 9), (23, None, None, None, None), rows[2]]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, step in corpus_pipeline.STAGES:
        documents = stage(step(spark, documents, str(tmp_path)))
        kept.append(sorted(x.doc_id for x in documents.collect()))
    assert kept[0] == sorted([*range(12), 2, 20, 22])
    assert kept[1] == [*range(12), 22]
    assert kept[2] == kept[3] == list(range(12))
    assert set(kept[4]) == set(range(12)) and "sequence_id" in documents.columns
