"""BPE encoding through a table of distinct words, and decoding by piece.

The tokenizer must drop white space and encode each word on its own, so a text
is split at white space, every distinct word of a block of texts is encoded
once, and the ids return to the words' positions by an Arrow ``take``. Words
repeat so often that this costs a fraction of encoding the texts themselves.
Decoding takes the piece of every id from the tokenizer's vocabulary, whose
size is fixed by its file, in the same way.

The table of words belongs to a task. It needs no shuffle and its size is
bounded, whatever the vocabulary of the whole corpus.

Token ids are held as packed little-endian unsigned 32-bit integers in a
binary column: compact in shuffles and files, and Spark's own ``sha2`` and
``crc32`` apply to them. ``unpack_ids`` gives an array column.

Defined results: a NULL or empty text has no ids, and no ids decode to an empty
text. Repeated rows are encoded each."""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.tables import read_input

#: The only splitting rule that the word table supports.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words of these characters need no Unicode normalisation, and WORD_PATTERN splits them, in lower case, as PLAIN_PARTS does.
PLAIN_WORD = r"^[!-~À-ÖØ-öø-ÿ]+$"
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|\n|[^a-z0-9ß-öø-ÿ\n]+")
#: Larger blocks repeat more words; a block's arrays take about ten times its size.
BLOCK_BYTES = 16 << 20
#: Texts and ids go through encoding and decoding in smaller blocks, as a task may have a worker for each.
STEP_BYTES = 4 << 20
MAX_PARTS = 300_000


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of about ``most`` bytes; a longer value is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield texts.slice(at, to - at)
        at = to


def joined(lists: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """The items of all lists in one array, and where each list begins (with the end)."""
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)), out=starts[1:])
    return np.fromiter(itertools.chain.from_iterable(lists), np.uint32, int(starts[-1])), starts


def taken(flat: np.ndarray, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists of ``joined`` that ``at`` names, one after the other, in the same form."""
    lists = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(flat)).take(pa.array(at))
    ends = np.zeros(len(at) + 1, np.int64)
    np.cumsum(np.diff(starts)[at], out=ends[1:])
    return lists.flatten().to_numpy(zero_copy_only=False), ends


class WordTable:
    """Encodes texts with one tokenizer, remembering up to ``max_parts`` parts of words between blocks."""

    def __init__(self, spec: str, max_parts: int = MAX_PARTS):
        from tokenizers import Tokenizer, pre_tokenizers

        rules = json.loads(spec)
        split = [x.get("pattern", {}).get("Regex") for x in (rules["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if split[:1] != [WORD_PATTERN] or rules.get("decoder") is not None:
            raise ValueError("the tokenizer must encode words on their own and drop white space")
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {i: to_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}
        self.max_parts = max_parts
        self.parts: dict[str, tuple[int, ...]] = {}

    def pieces(self) -> pa.Array:
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        out = [""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            out[i] = piece
        return pa.array(out, pa.string())

    def _part(self, part: str) -> tuple[int, ...]:
        if part == "\n":
            return ()
        text = part if part.isascii() else part.translate(self.byte_letters)
        return tuple([x.id for x in self.model.tokenize(text)])

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of plain characters: their parts are found in one pass and encoded once each."""
        at = pa.array(PLAIN_PARTS.findall("\n".join([*words, ""]).lower()), pa.string()).dictionary_encode()
        parts = at.dictionary.to_pylist()
        if len(self.parts) > self.max_parts:
            self.parts.clear()
        encoded = list(map(self.parts.get, parts))
        for i, ids in enumerate(encoded):
            if ids is None:
                encoded[i] = self.parts[parts[i]] = self._part(parts[i])
        codes = at.indices.to_numpy(zero_copy_only=False)
        ids, ends = taken(*joined(encoded), codes)
        word_ends = np.flatnonzero(codes == parts.index("\n")) if words else np.zeros(0, np.int64)
        return ids, np.concatenate([[0], ends[word_ends]])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words; what is not plain goes through the tokenizer's own normaliser."""
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN_WORD), pc.match_substring(words, "<|"))
        other = tuple(x.ids for x in self.tokenizer.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False))
        ids, starts = self._plain(words.filter(plain).to_pylist())
        more, more_starts = joined(other)
        mask = plain.to_numpy(zero_copy_only=False)
        order = np.where(mask, np.cumsum(mask) - 1, mask.sum() + np.cumsum(~mask) - 1)
        return taken(np.concatenate([ids, more]), np.concatenate([starts, starts[-1] + more_starts[1:]]), order)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (with the end)."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        at = split.flatten().dictionary_encode()
        ids, ends = taken(*self.encode_words(at.dictionary), at.indices.to_numpy(zero_copy_only=False))
        offsets = split.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]


@functools.lru_cache(maxsize=2)
def word_table(spec: str) -> WordTable:
    """One table for each Python worker; it lives on between tasks."""
    return WordTable(spec)


@functools.lru_cache(maxsize=2)
def piece_table(spec: str) -> pa.Array:
    return WordTable(spec).pieces()


def packed(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values holding ids[starts[i]:starts[i + 1]] as little-endian unsigned 32-bit integers."""
    flat = np.ascontiguousarray(ids, dtype="<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(starts * 4, np.int64)), pa.py_buffer(flat)]).cast(pa.binary())


def unpacked(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``packed``; NULL has no ids."""
    values = pc.fill_null(values, b"").cast(pa.large_binary())
    starts = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    whole = np.frombuffer(data, "<u4", count=int(starts[-1]) // 4) if data is not None and starts[-1] else np.zeros(0, "<u4")
    return whole[starts[0] // 4:], (starts - starts[0]) // 4


@F.arrow_udf(T.ArrayType(T.LongType()))
def unpack_ids(ids: pa.Array) -> pa.Array:
    """Packed ids as an array<bigint> column; NULL gives an empty array."""
    flat, starts = unpacked(ids)
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(flat.astype(np.int64)))


def encode_texts(df: DataFrame, spec: str, text: str = "text", ids: str = "ids", keep: tuple = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the packed token ids of the whole ``text``."""
    shared = df.sparkSession.sparkContext.broadcast(spec)
    source = df.select(*keep, F.col(text).alias("__text"))

    def run(batches):
        table = word_table(shared.value)
        for batch in batches:
            at = 0
            for part in blocks(batch.column(len(keep)), STEP_BYTES):
                rows = batch.slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], packed(*table.encode(part))], names=[*keep, ids])

    schema = T.StructType([*source.schema.fields[:-1], T.StructField(ids, T.BinaryType())])
    return source.mapInArrow(run, schema)


def decode_ids(df: DataFrame, spec: str, ids: str = "ids", text: str = "decoded", keep: tuple = ("doc_id", "ids")) -> DataFrame:
    """The columns ``keep`` and the decoded text: the pieces of the ids, joined by spaces."""
    shared = df.sparkSession.sparkContext.broadcast(spec)
    source = df.select(*keep, F.col(ids).alias("__ids"))

    def run(batches):
        pieces = piece_table(shared.value)
        for batch in batches:
            at = 0
            for part in blocks(batch.column(len(keep)), STEP_BYTES):
                rows = batch.slice(at, len(part))
                at += len(part)
                flat, starts = unpacked(part)
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pieces.take(pa.array(flat)))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pc.binary_join(lists, " ")], names=[*keep, text])

    schema = T.StructType([*source.schema.fields[:-1], T.StructField(text, T.StringType())])
    return source.mapInArrow(run, schema)


def document_token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    spec = tokenizer_json(tokenizer_dir)
    ids = encode_texts(read_input(spark, root, "documents"), spec)
    return decode_ids(ids, spec).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
