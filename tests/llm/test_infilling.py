"""Fill-in-the-middle samples against a plain count of tokens. All texts are made up."""

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wardflow.llm import infilling

TOKEN = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def texts():
    rng = np.random.default_rng(3)
    words = ["a", "de", "\u00e9t\u00e9", "\U0001f600", "x" * 70, "\u00a0", "word"]
    spaces = [" ", "  ", "\n", "\t\r\n", "\x0b\x0c"]
    shared = "".join(str(w) + str(s) for w, s in zip(rng.choice(words, 3000), rng.choice(spaces, 3000)))
    odd = [None, "", " ", "x", "  x", "x  ", "a <S> b", "<P", "a<", "<S<M", "z" * 9000, " " * 9000, "a " * 5000]
    return odd + [shared[i:i + n] for i in range(0, 4000, 97) for n in (40, 3000)] + [shared] * 3


def wanted(doc_id, text, seed=42):
    text = text or ""
    tokens = TOKEN.findall(text)
    h = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_plain_count(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts() * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string, sample string")
    samples = infilling.infilling_samples(docs).withColumn("back", infilling.original_text(F.col("sample"), F.col("form")))
    found = {r["doc_id"]: r for r in samples.collect()}
    forms = set()
    for i, text, *_ in rows:
        assert tuple(found[i])[1:6] == wanted(i, text), i
        assert found[i]["back"] == (text or "")
        forms.add(found[i]["form"])
    assert forms == {"plain", "spm", "psm"}
    assert infilling.infilling_samples(docs.limit(0)).count() == 0


def test_repeated_passages_are_counted_once():
    memory = infilling.ChunkMemory()
    passage = texts()[-1]
    list(memory.texts(pa.array([passage])))
    size = memory.size
    tokens = list(memory.texts(pa.array(["Another beginning. " + passage + " And an end.", passage])))
    assert memory.size - size < len(passage.encode()) / 4
    assert [t.n for t in tokens] == [len(TOKEN.findall(t.text.decode())) for t in tokens]


def test_every_place_between_tokens():
    for text in texts()[1:40]:
        (tokens,) = infilling.ChunkMemory(most=100).texts(pa.array([text]))
        ends = np.cumsum([0, *map(len, TOKEN.findall(text))])
        assert [tokens.characters_before(i) for i in range(tokens.n + 1)] == ends.tolist()


def test_digests_of_documents(spark, tmp_dir):
    spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    for row in infilling.document_infilling_digests(spark, tmp_dir).collect():
        *places, sample = wanted(row["doc_id"], {1: "some text", 2: ""}[row["doc_id"]])
        text = {1: "some text", 2: ""}[row["doc_id"]]
        assert tuple(row)[1:] == (*places, hashlib.sha256(sample.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
