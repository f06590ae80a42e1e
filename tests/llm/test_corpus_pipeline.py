"""The whole pipeline over a small corpus that the test makes up, with columns whose names the stages use themselves."""

import numpy as np
import pytest

import corpus_pipeline

TEXT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copy string, of string, times string, id string, label string, score string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = np.random.default_rng(6)
    words = np.array([f"word{i}" for i in range(400)])
    texts = [" ".join(rng.choice(words, 60)) for _ in range(400)]
    for i in range(0, 400, 8):
        texts[i] = texts[i].replace("word1", "vile curse word1")  # toxic
    for i in range(1, 400, 8):
        texts[i] = texts[i].replace(" ", " $#$# ")  # of low quality
    texts[10] = texts[2]
    texts[11] = texts[3] + " word7"
    rows = [(i, t, "en", f"source{i % 3}", len(t), *["x"] * 6) for i, t in enumerate(texts)] + [(1000, None, None, None, None, *["x"] * 6), (1001, "", "en", "source1", 0, *["x"] * 6)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, TEXT_COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 8 != 1), int(i % 8 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, corpus)
        if name != "tokens":
            assert result.columns == docs.columns
        docs = corpus_pipeline.staged(result, "test-stage")
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    assert sum(i % 8 == 0 for i in kept["toxicity"]) <= 3 and len(kept["toxicity"]) >= 340
    assert sum(i % 8 == 1 for i in kept["quality"]) <= 3
    assert {2, 3} <= set(kept["near duplicates"]) and not {10, 11} & set(kept["near duplicates"])
    assert set(kept["source mix"]) <= set(kept["near duplicates"]) and len(kept["tokens"]) == len(kept["source mix"])
