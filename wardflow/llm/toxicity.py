"""Toxicity scores from class-conditional Kneser-Ney models.

Two models of the letters of words, one of toxic and one of ordinary texts, give
each letter a probability after the (up to) five letters before it in its word.
Both discount what they have seen and give the rest to one model of all texts, which does
the same with a lower-order model, whose counts are of distinct continuations. Where
neither class has evidence of its own, both therefore say the same and the letter counts
for nothing; rare words are judged by the beginnings and endings that they share with others.

The score of a text is the difference of its two log-likelihoods, as a sum and normalised
by length, and that of its most toxic word, which a long text would drown out, put through
a logistic curve fitted on texts that the models did not see.

Texts are read once and written as blocks of their distinct words, a fraction of their
size. Labels join the documents' places in these blocks, not the texts. All labelled training
texts are counted, in Spark, and the counts of every n-gram lie in a written table until the
ratios are known. Texts are scored by a join of its ratios, and of what each history leaves to n-grams that never followed
it, with the distinct n-grams of each block. Nothing that grows with the corpus is held by one
process.

Defined results: a NULL or empty text has no evidence and gets the score of a text
whose likelihoods are equal; without any labelled text of one class, every score is
0. Repeated rows score alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.labels import fit_logistic, fold, known_labels, sampled
from wardflow.llm.tables import read_input, staged, staged_within
from wardflow.llm.tokens import BLOCK_BYTES, blocks

HISTORY = 5
DISCOUNT = 0.75
#: Letters for which a class takes the word of the model of both, besides those discounted. Classes of one language mostly agree.
STRENGTH = 10.0
#: Training texts scored to fit the logistic curve, at most.
CURVE_TEXTS = 20_000
#: Texts are split into words in parts of this size; larger blocks repeat more n-grams.
PART_BYTES = 4 << 20
#: Words whose letters are hashed at a time.
WORDS = 1 << 15
FACTOR = 0x9E3779B97F4A7C15
#: Tells the key of a history from that of an n-gram with the same letters.
HISTORY_MARK = 0x5851F42D4C957F2D


def letter_hashes(words: pa.Array, history: int = HISTORY):
    """For each letter and end of the words: its word, and hashes of its n-gram, its history, and both without their first letter."""
    text = "\n" + "\n".join(words.to_pylist()) + "\n"
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1)
    breaks = letters == 11
    word = np.cumsum(breaks)[:-1] - 1
    at = np.arange(len(letters))
    start = np.maximum.accumulate(np.where(breaks, at, 0))[:-1]  # of the word before each next letter
    longest = np.minimum(at[1:] - start, history)

    # Letters weighted by powers of a factor: a difference of sums has the letters between, and the inverse power moves them to the front.
    powers, inverse = (np.cumprod(np.full(len(letters) + 1, x, np.uint64)) for x in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers[:-1])])

    def hashed(length: np.ndarray, end: np.ndarray) -> np.ndarray:
        first = end + 1 - length
        out = (sums[end + 1] - sums[first]) * inverse[first]
        out ^= out >> np.uint64(32)
        out *= np.uint64(FACTOR)
        return out ^ (out >> np.uint64(29))

    end = at[1:]
    keep = ~(breaks[1:] & breaks[:-1])  # an empty word has no letters and no end
    gram, before = hashed(longest + 1, end), hashed(longest, end - 1)
    return word, keep, gram, before, hashed(longest, end), hashed(longest - 1, end - 1)


def block_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words of the texts, the word at each position, and where each text begins (with the end)."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    at = pc.utf8_lower(split.flatten()).dictionary_encode()
    offsets = split.offsets.to_numpy()
    return at.dictionary, at.indices.to_numpy(zero_copy_only=False), offsets - offsets[0]


def count_letters(written: DataFrame, labelled: DataFrame) -> DataFrame:
    """Class counts of all n-grams in the labelled texts: gram, history, lower, lower_history, toxic, ordinary.

    ``written`` has the blocks of ``word_blocks``, and ``labelled`` the block, place and label of texts in them."""
    names = ["gram", "history", "lower", "lower_history", "toxic", "ordinary"]

    def run(texts: pa.Table, block: pa.Table) -> pa.Table:
        out = [pa.table([pa.array([], pa.int64())] * len(names), names=names)]
        if texts.num_rows and block.num_rows:
            row = {x: block[x][0].as_py() for x in block.column_names}
            kinds, codes = unpack(row["kinds"]), np.cumsum(unpack(row["codes"]), dtype=np.uint32)
            known = np.full(len(kinds), -1)
            known[texts["place"].to_numpy()] = texts["label"].to_numpy()
            label = np.repeat(known, kinds)
            # A word counts once for each text, or one repetitive text would make its words distinctive.
            words = word_list(row["words"])
            uses = np.stack([np.bincount(codes[label == x], minlength=len(words)) for x in (1, 0)])
            met = np.flatnonzero(uses.any(0))
            for at in range(0, len(met), WORDS):
                some = met[at:at + WORDS]
                word, keep, *hashes = letter_hashes(words.take(pa.array(some)))
                grams, first, place = np.unique(hashes[0][keep], return_index=True, return_inverse=True)
                counts = [np.bincount(place, x[some][word[keep]]).astype(np.int64) for x in uses]
                out.append(pa.table([grams.view(np.int64), *[x[keep][first].view(np.int64) for x in hashes[1:]], *counts], names=names))
        return pa.concat_tables(out)

    found = labelled.select("block", "place", "label").groupBy("block").cogroup(written.select("block", "words", "kinds", "codes").groupBy("block")).applyInArrow(
        run, ", ".join(f"{x} long" for x in names))
    return found.groupBy("gram").agg(*[F.first(x).alias(x) for x in names[1:4]], F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """The log of toxic over ordinary probability by key: of each n-gram counted, and after each history of all others.

    An n-gram that neither class has after a history gets what they leave to the shared model, whose own part cancels out."""
    histories = counts.groupBy(F.col("history").alias("h")).agg(F.count("*").alias("kinds"), *[
        f(x).alias(f"{x}_{name}") for x in ("toxic", "ordinary") for name, f in (("all", F.sum), ("kinds", lambda x: F.count_if(F.col(x) > 0)))])
    lower = counts.groupBy("lower", "lower_history").agg(F.count("*").alias("before"))
    totals = lower.groupBy(F.col("lower_history").alias("lh")).agg(F.sum("before").alias("all"), F.count("*").alias("lower_kinds"))
    shared = lower.join(totals, F.col("lower_history") == F.col("lh")).select(F.col("lower").alias("l"), (
        (F.col("before") - DISCOUNT + DISCOUNT * F.col("lower_kinds") / 128) / F.col("all")).alias("shared"))

    def left(name: str):  # what a class leaves to the model of both after a history; all, if it never saw it
        return (STRENGTH + DISCOUNT * F.col(f"{name}_kinds")) / (STRENGTH + F.col(f"{name}_all"))

    both = F.col("toxic_all") + F.col("ordinary_all")
    of_both = (F.col("toxic") + F.col("ordinary") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("shared")) / both

    def probability(name: str):
        return F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / (STRENGTH + F.col(f"{name}_all")) + left(name) * of_both

    seen = counts.join(histories, F.col("history") == F.col("h")).join(shared, F.col("lower") == F.col("l"))
    unseen = histories.select(F.col("h").bitwiseXOR(F.lit(HISTORY_MARK)).alias("key"), F.log(left("toxic") / left("ordinary")).cast("float").alias("ratio"))
    return seen.select(F.col("gram").alias("key"), F.log(probability("toxic") / probability("ordinary")).cast("float").alias("ratio")).unionAll(unseen)


def text_id(text: str | Column) -> Column:
    """What scores are joined by: a digest of the text, the same for NULL and empty ones."""
    return F.unhex(F.md5(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")))


def squeeze(data: bytes) -> bytes:
    """Compressed, with the length in front."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def expand(squeezed: bytes) -> bytes:
    return pa.Codec("zstd").decompress(squeezed[8:], int.from_bytes(squeezed[:8], "little"), asbytes=True)


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their first, second, third and fourth bytes together."""
    return squeeze(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(expand(packed), np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def word_list(packed: bytes) -> pa.Array:
    return pa.array(expand(packed).decode().split("\n"), pa.string())


def word_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of texts as distinct words, and per text its id and document, the number of its distinct words, which they are, and how often each comes."""
    columns = ["block", "words", "ids", "docs", "kinds", "codes", "times"]

    def packed(number: int, held: list[tuple]) -> pa.RecordBatch:
        lists, codes, kinds, times, ids, docs = zip(*held)
        words = pa.concat_arrays(lists).dictionary_encode()  # of all parts
        starts = np.cumsum([0, *map(len, lists[:-1])])
        kinds = np.concatenate(kinds)
        codes = words.indices.to_numpy()[np.concatenate([c + start for c, start in zip(codes, starts)])]
        order = np.lexsort((codes, np.repeat(np.arange(len(kinds)), kinds)))  # small steps between a text's words pack well
        codes, times = codes[order], np.concatenate(times)[order]
        row = [squeeze("\n".join(words.dictionary.to_pylist()).encode()), b"".join(ids), b"".join(docs), pack(kinds),
               pack(np.diff(codes.astype(np.uint32), prepend=np.uint32(0))), pack(times)]
        return pa.RecordBatch.from_arrays([pa.array([(TaskContext.get().partitionId() << 32) + number]), *[pa.array([x], pa.binary()) for x in row]], names=columns)

    def run(batches) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for batch in batches:
            at = 0
            for part in blocks(batch.column(2), PART_BYTES):
                rows = batch.slice(at, len(part))
                at, size = at + len(part), size + part.nbytes
                words, codes, starts = block_words(part)
                n = max(len(words), 1)
                pairs, times = np.unique(np.repeat(np.arange(len(part)), np.diff(starts)) * n + codes, return_counts=True)
                # A NULL document id is never looked up.
                docs = pc.fill_null(rows.column(1), np.iinfo(np.int64).min).to_numpy().tobytes()
                held.append((words, pairs % n, np.bincount(pairs // n, minlength=len(part)), times, b"".join(rows.column(0).to_pylist()), docs))
                if size >= 2 * BLOCK_BYTES:
                    yield packed(number, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield packed(number, held)

    source = docs.select(text_id(text).alias("id"), F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return source.mapInArrow(run, "block long, " + ", ".join(f"{x} binary" for x in columns[1:]))


def text_places(written: DataFrame) -> DataFrame:
    """Where each document's text is: doc, id (of the text), block and place."""
    def run(batches):
        for batch in batches:
            for block, ids, docs in zip(*(c.to_pylist() for c in batch.columns)):
                docs = np.frombuffer(docs, np.int64)
                yield pa.RecordBatch.from_arrays([docs, pa.array([ids[i:i + 16] for i in range(0, len(ids), 16)], pa.binary()), np.full(len(docs), block), np.arange(len(docs))],
                                                 names=["doc", "id", "block", "place"])

    return written.select("block", "ids", "docs").mapInArrow(run, "doc long, id binary, block long, place long")


def word_keys(packed: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For the letters of packed words, some words at a time: the keys of the n-gram and of its history, the word, and how many words these are."""
    words = word_list(packed)
    for at in range(0, len(words), WORDS):
        part = words[at:at + WORDS]
        word, keep, gram, history, *_ = letter_hashes(part)
        yield gram[keep].view(np.int64), history[keep].view(np.int64) ^ HISTORY_MARK, word[keep], len(part)


def text_evidence(written: DataFrame, ratios: DataFrame) -> DataFrame:
    """Per distinct text: id, the sum of its letters' log ratios (total), that of its most toxic word (strongest; at least 0) and its number of words."""
    def wanted(batches):
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = np.unique(np.concatenate([np.unique(np.concatenate(x[:2])) for x in word_keys(packed.as_py())]))
                for at in range(0, len(keys), 1 << 18):
                    part = keys[at:at + (1 << 18)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), block)), pa.array(part)], names=["block", "wanted"])

    def add_up(found: pa.Table, block: pa.Table) -> pa.Table:
        found = found.sort_by("key")
        # One more entry, so that every place exists.
        keys, ratios = (np.append(found[x].to_numpy(), y) for x, y in (("key", np.int64(0)), ("ratio", np.float32(0))))

        def look_up(key: np.ndarray, otherwise) -> np.ndarray:
            place = np.searchsorted(keys[:-1], key)
            return np.where((keys[place] == key) & (place < len(keys) - 1), ratios[place], otherwise)

        row = {x: block[x][0].as_py() for x in block.column_names}
        by_word = np.concatenate([np.bincount(word, look_up(gram, look_up(history, 0.0)), size) for gram, history, word, size in word_keys(row["words"])])
        kinds, times = unpack(row["kinds"]), unpack(row["times"])
        text, codes = np.repeat(np.arange(len(kinds)), kinds), np.cumsum(unpack(row["codes"]), dtype=np.uint32)
        strongest = np.zeros(len(kinds))
        np.maximum.at(strongest, text, by_word[codes])
        ids = [row["ids"][i:i + 16] for i in range(0, len(row["ids"]), 16)]
        return pa.table({"id": pa.array(ids, pa.binary()), "total": np.bincount(text, by_word[codes] * times, len(kinds)).astype(float), "strongest": strongest,
                         "words": np.bincount(text, times, len(kinds)).astype(np.int64)})

    found = written.select("block", "words").mapInArrow(wanted, "block long, wanted long").join(ratios, F.col("wanted") == F.col("key")).select("block", "key", "ratio")
    sums = found.groupBy("block").cogroup(written.drop("docs").groupBy("block")).applyInArrow(add_up, "id binary, total double, strongest double, words long")
    return staged(sums.groupBy("id").agg(*[F.max(x).alias(x) for x in ("total", "strongest", "words")]), "text-evidence")


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out_folds: int = 5, label: str = "toxic") -> DataFrame:
    """id (see ``text_id``) and score of each distinct text of ``docs``.

    Learns from the labelled documents outside fold 0: the last fold fits the curve, the others are counted. If either
    part lacks a class that the other has, all are counted, and a text is toxic if its likelihood as a toxic one is higher."""
    written = staged(word_blocks(docs), "text-words")
    known = known_labels(labels, label).withColumn("fold", fold("of", held_out_folds)).filter("fold > 0")
    for_curve = F.col("fold") == held_out_folds - 1
    labelled = staged(text_places(written).join(known, F.col("doc") == F.col("of")).select("id", "block", "place", "label", "fold", "of"), "labelled-texts")
    counted = {(x["for_curve"], x["label"]): x["count"] for x in labelled.groupBy(for_curve.alias("for_curve"), "label").count().collect()}
    if len({label for _, label in counted}) < 2:
        return docs.select(text_id("text").alias("id")).distinct().withColumn("score", F.lit(0.0))
    fitted = len(counted) == 4
    with staged_within(count_letters(written, labelled.filter(~for_curve) if fitted else labelled), "letter-counts") as counts:
        ratios = staged(log_ratios(counts), "letter-ratios")  # so that the counts and the joins before it free their disk
    evidence = text_evidence(written, ratios)
    n = F.greatest("words", F.lit(1))
    if not fitted:
        return evidence.select("id", (1 / (1 + F.exp(-F.col("total") / n))).alias("score"))
    features = [F.col("total") / n, F.col("total") / F.sqrt(n), F.col("total"), F.col("strongest"), F.log(n)]
    sample = sampled(labelled.filter(for_curve), "of", CURVE_TEXTS, counted[True, 0] + counted[True, 1]).select("label", F.col("id").alias("text"), "of")
    rows = sample.join(evidence, F.col("text") == F.col("id")).select("label", F.array(*features).alias("x"), "of").collect()
    rows.sort(key=lambda x: x["of"])
    x = np.array([x["x"] for x in rows])
    mean, spread = x.mean(0), x.std(0) + 1e-9
    *weights, constant = fit_logistic((x - mean) / spread, np.array([x["label"] for x in rows]))
    weights = weights / spread
    log_odds = sum((F.lit(float(w)) * f for w, f in zip(weights, features)), F.lit(float(constant - weights @ mean)))
    return evidence.select("id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is never learnt from."""
    docs = read_input(spark, root, "documents")
    scores = toxicity_scores(docs, read_input(spark, root, "labels"))
    return docs.select("doc_id", text_id("text").alias("of")).join(scores, F.col("of") == F.col("id")).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
