"""Text operators against brute force and round trips on small rows, odd ones included. All texts are made up."""

import os
import re
import struct
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardflow.llm import labels, mixing, quality, shingle_join, tokens, toxicity, wavelet
from wardflow.llm.tables import staged, staged_within

DOCS = "doc_id long, text string, source string, size string"
ODD = ["", None, "   ", "It's  a\ttest\nÅngström é 12 <|endoftext|> x!!", "one two", "日本 語 ΑΣ", "a b c d e f g h " * 300, "a b c d e f g h " * 300]


@pytest.fixture(scope="module")
def spec():
    return tokens.tokenizer_json()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a" if i % 3 else None, "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, DOCS)


def test_encoding_equals_the_library_and_decodes(docs, spec):
    library = tokens.word_table(spec).tokenizer
    got = {r["doc_id"]: r for r in tokens.decode_ids(tokens.encode_texts(docs, spec), spec).withColumn("list", tokens.unpack_ids("ids")).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["list"] == ids
        assert bytes(got[i]["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_wavelet_matrix_access_count_and_find():
    rows = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint32) ** 2
    matrix = wavelet.WaveletMatrix.build(rows)
    assert (matrix.tokens() == rows).all()
    for at in (0, 7, 511, 512, 2999):
        assert matrix.token(at) == rows[at]
        assert matrix.count(int(rows[5]), at) == int((rows[:at] == rows[5]).sum())
    places = np.flatnonzero(rows == rows[5])
    assert [matrix.find(int(rows[5]), k) for k in (0, 3, len(places) - 1)] == [places[0], places[3], places[-1]]
    assert matrix.find(int(rows[5]), len(places)) is None and matrix.count(7) == 0


def test_token_shards_round_trip(spark, docs, spec, tmp_dir):
    wavelet.write_token_shards(docs.repartition(3), spec, 2, f"{tmp_dir}/shards", shard_bytes=100)
    got = sorted(wavelet.read_token_shards(spark, f"{tmp_dir}/shards").collect())
    library, start = tokens.word_table(spec).tokenizer, 0
    for row, text in zip(got, ODD, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], zlib.crc32(row["tokens"])) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 2 else f"s{i % 10}", "x") for i in range(4000)] + [(9000, None, None, "x"), (9001, "a b", None, "x")]
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    by_source = found.fillna({"source": "null"}).groupby("source").agg(target=("target", "first"), size=("size", "sum"), taken=("taken", "sum"))
    assert abs(by_source["target"].sum() - by_source["size"].sum()) < 1e-6
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-9).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 7).all()


def similar_groups(texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, label))]


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = list(ODD)
    for _ in range(12):
        base = rng.integers(0, 900, 60).astype(str).tolist()
        for changes in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for at in rng.integers(0, 60, changes):
                copy[at] = "changed"
            texts.append(" ".join(copy + ["common", "passage", "of", "all", "the", "texts", "here"]))
    found = shingle_join.near_duplicate_groups(spark.createDataFrame([(i, t, "a", "x") for i, t in enumerate(texts)], DOCS).repartition(3))
    assert sorted(map(tuple, found.collect())) == similar_groups(texts)


def test_sets_with_many_common_shingles_meet_once(spark):
    entries = [(c, s, 60, c, s) for s in (1, 2) for c in range(8)] + [(c, 3, 60, c - 5, 3) for c in range(5, 12)]
    met = shingle_join.pairs_across(spark.createDataFrame(entries, "column long, set long, n long, place long, group long"))
    assert sorted((r["a"], r["b"]) for r in met.collect()) == [(1, 2), (1, 3), (2, 3)]


def test_frequent_shingles_are_known_in_many_small_parts(spark):
    texts = spark.createDataFrame([(f"{i} {i} {i} {i} {i} a passage of all texts",) for i in range(90)], "text string")
    levels = shingle_join.column_levels(texts.repartition(30))
    hashes, _ = shingle_join.shingle_sets(pa.array(["a passage of all texts"]))
    assert levels[int(hashes[0]) >> (64 - shingle_join.SLOT_BITS)] >= 5


def test_files_of_a_block_go_at_its_end(spark):
    with staged_within(spark.range(5), "test-numbers") as numbers:
        folder = Path(urlparse(numbers.inputFiles()[0]).path).parent
        assert numbers.count() == 5 and folder.exists()
        beside = staged(numbers, "test-numbers")
    assert not folder.exists() and folder.parent.exists() and beside.count() == 5


def labelled(spark, marked, plain, label):
    rng, rows = np.random.default_rng(5), []
    for i in range(1500):
        words = [f"w{x}" for x in rng.integers(0, 300, 40)]
        rows.append((i, marked(words, rng) if i % 4 == 0 else plain(words), "a", "x"))
    labels = spark.createDataFrame([(i, int((i % 4 == 0) == (label == "toxic"))) for i in range(1500)], f"doc_id long, {label} int")
    return spark.createDataFrame(rows + [(5000, None, None, None), (5001, "", None, None)], DOCS), labels


def toxicity_of(docs, labels):
    scores = toxicity.toxicity_scores(docs, labels)
    return docs.join(scores, toxicity.text_id("text") == scores["id"]).select("doc_id", toxicity.fold("doc_id", 5).alias("fold"), "score").collect()


def test_toxicity_on_held_out_texts(spark):
    def marked(words, rng):
        for at in rng.integers(0, 40, 4):
            words[at] = f"grobian{rng.integers(0, 10**6)}"  # never the same word twice: only its beginning tells
        return " ".join(words)

    docs, labels = labelled(spark, marked, " ".join, "toxic")
    rows = toxicity_of(docs, labels)
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in rows if r["fold"] == 0 and r["doc_id"] < 5000]
    assert np.mean(right) > 0.97 and all(0 <= r["score"] <= 1 for r in rows)


def test_counts_of_letters_go_before_texts_are_scored(spark, monkeypatch):
    left, score = [], toxicity.text_evidence

    def scored(written, ratios):
        folder = Path(urlparse(ratios.inputFiles()[0]).path).parent
        left.extend(x.name.rsplit("-", 1)[0] for x in (folder, *folder.parent.glob("letter-counts-*")))
        return score(written, ratios)

    monkeypatch.setattr(toxicity, "text_evidence", scored)
    assert toxicity_of(*labelled(spark, lambda words, rng: " ".join(words + ["grobian"]), " ".join, "toxic"))
    assert left == ["letter-ratios"]


def letter_ratios(spark, texts):
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(texts)], "doc_id long, text string, label int").persist()
    written = staged(toxicity.word_blocks(docs), "test-words")
    labelled = toxicity.text_places(written).join(docs, F.col("doc") == F.col("doc_id")).select("block", "place", "label")
    return toxicity.log_ratios(toxicity.count_letters(written, labelled))


def evidence_of(spark, texts, ratios):
    found = toxicity.text_evidence(staged(toxicity.word_blocks(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")), "test-words"), ratios)
    ids = spark.createDataFrame([(t,) for t in texts], "text string").select("text", toxicity.text_id("text").alias("of"))
    return {r["text"]: r["total"] for r in ids.join(found, ids["of"] == found["id"]).collect()}


def test_every_ngram_of_a_large_vocabulary_counts(spark):
    rng = np.random.default_rng(3)
    words = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 5))) for _ in range(100_000)]  # made up; 600,000 n-grams, hardly one twice
    texts = [(" ".join(words[i::1000]), i % 2) for i in range(1000)]
    ratios = letter_ratios(spark, texts)
    assert ratios.count() > 800_000
    found = evidence_of(spark, [t for t, _ in texts], ratios)
    assert all((found[t] > 0) == bool(label) for t, label in texts)


def test_rare_and_unseen_ngrams_back_off(spark):
    ratios = letter_ratios(spark, [("plain words here", 0)] * 9 + [("plain grobian here", 1)])
    found = evidence_of(spark, ["grobian", "grobiax", "words", "", None], ratios)
    assert found["grobian"] > found["grobiax"] > 0 > found["words"] and found[""] == 0
    # Only the toxic class has seen a letter after grob, once, and so leaves less to others.
    history = toxicity.letter_hashes(pa.array(["grobi"]))
    key = int(history[3].view(np.int64)[4]) ^ toxicity.HISTORY_MARK
    assert ratios.filter(f"key = {key}").first()["ratio"] == pytest.approx(np.log(10.75 / 11))


def test_toxicity_where_one_fold_lacks_a_class(spark):
    folds = {r["id"]: r["fold"] for r in spark.range(60).select("id", toxicity.fold("id", 5).alias("fold")).collect()}
    toxic = [i for i, f in folds.items() if f in (1, 2)]
    docs = spark.createDataFrame([(i, "you grobian" if i in toxic else "" if i == 0 else "good day", "a", "x") for i in folds], DOCS)
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in folds], "doc_id long, toxic int")
    assert all((r["score"] > 0.5) == (r["doc_id"] in toxic) for r in toxicity_of(docs, labels))


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, lambda words, rng: "$$$ ".join(words), " ".join, "quality")
    score = quality.quality_scorer(spark, quality.fit_quality(docs, labels))
    rows = docs.select("doc_id", quality.fold("doc_id", 3).alias("fold"), score("text").alias("score")).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in rows if r["fold"] == 1 and r["doc_id"] < 5000]
    assert np.mean(right) > 0.97 and all(0 <= r["score"] <= 1 for r in rows)


def test_empty_tables(spark, spec, docs, tmp_dir):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert tokens.encode_texts(none, spec).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert shingle_join.near_duplicate_groups(none).count() == 0
    wavelet.write_token_shards(none, spec, 2, f"{tmp_dir}/none")
    assert wavelet.read_token_shards(spark, f"{tmp_dir}/none").count() == 0
    assert [r["score"] for r in toxicity_of(docs, labels)] == [0] * len(ODD)
    assert quality.fit_quality(docs, labels).score(pa.array(["a", None])).tolist() == [1, 1]


def test_even_odds_count_as_toxic(spark, tmp_dir):
    """Without texts of both classes in every fold no curve is fitted, and a text without words scores one half."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["you grobian", "good day", None, ""] * 2)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, 0), (4, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    rows = toxicity.toxic_documents(spark, tmp_dir).collect()
    assert {(r["score"], r["predicted"]) for r in rows if r["doc_id"] % 4 > 1} == {(0.5, 1)}
    assert len(rows) == 8 and all(r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_samples_stay_near_their_bound(spark):
    ids = spark.range(100_000)
    assert 4500 < labels.sampled(ids, "id", 5000, 100_000).count() < 5500
    assert labels.sampled(ids, "id", 5000, 4000).count() == 100_000


def test_texts_longer_than_a_block(spark):
    rng = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(5000)])
    long = " ".join(rng.choice(words, 900_000))
    docs = spark.createDataFrame([(0, long), (1, "w1 w2"), (2, None)], "doc_id long, text string")
    written = staged(toxicity.word_blocks(docs), "test-words").collect()
    kinds = np.concatenate([toxicity.unpack(r["kinds"]) for r in written])
    assert sorted(kinds.tolist()) == [1, 2, 5000]  # an empty text counts as one empty word
    assert sum(int(toxicity.unpack(r["times"]).sum()) for r in written) == 900_003
