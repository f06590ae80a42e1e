"""Token ids in compressed wavelet-matrix files.

Documents are put in ascending order of their ids over the whole output, encoded
and cut into shards of up to 16 MB of text; no document is cut. A shard is one
row of one Parquet file, so any store that Spark writes to can hold it. It has a
wavelet matrix of the shard's tokens: one plane of bits for each binary digit,
most significant first, each ordered by the digits before, with the number of set
bits before every 512th position. From one such file, ``WaveletMatrix`` reads a
token at a position, counts a token before a position and finds its n-th
occurrence in time that depends on the number of planes, not of tokens.

Tokens are renumbered by frequency within the shard first, which leaves the
upper planes almost empty and lets the file's compression shrink them.

Defined results: a NULL or empty text has the end token alone. Rows with the same
document id follow each other in the order of their texts. An empty table gives
no shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import read_input
from wardflow.llm.tokens import BLOCK_BYTES, blocks, tokenizer_json, word_table
from wardflow.session import work_dir

RANK_BITS = 512
SHARD_SCHEMA = ("shard long, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, alphabet binary, "
                "planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """Access, counting and search over the tokens of one shard."""

    def __init__(self, n: int, alphabet: bytes, planes: list[bytes], ranks: list[bytes]):
        self.n = n
        self.alphabet = np.frombuffer(alphabet, "<u4")
        self.planes = [np.frombuffer(x, np.uint8) for x in planes]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
        place = np.zeros(len(counts), np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
        place[alphabet] = np.arange(len(alphabet))
        level, planes, ranks = place[tokens], [], []
        for digit in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            ones = (level >> digit & 1).astype(bool)
            bits = np.packbits(ones)
            planes.append(bits.tobytes())
            blocks_of_bits = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BITS // 8), dtype=np.uint32)
            ranks.append(np.concatenate([[0], np.cumsum(blocks_of_bits)]).astype("<u4").tobytes())
            level = np.concatenate([level[~ones], level[ones]])
        return cls(len(tokens), alphabet.astype("<u4").tobytes(), planes, ranks)

    def _ones(self, plane: int, to: int) -> int:
        """Set bits among the first ``to`` of a plane."""
        block, rest = divmod(to, RANK_BITS)
        start = block * RANK_BITS // 8
        bits = self.planes[plane][start:start + (rest + 7) // 8].copy()
        if rest % 8:
            bits[-1] &= 0xFF00 >> rest % 8 & 0xFF
        return int(self.ranks[plane][block]) + int(np.bitwise_count(bits).sum())

    def _zeros(self, plane: int) -> int:
        return self.n - int(self.ranks[plane][-1])

    def token(self, at: int) -> int:
        """The token at a position from 0."""
        code = 0
        for plane in range(len(self.planes)):
            one = int(self.planes[plane][at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(plane, at)
            at = self._zeros(plane) + ones if one else at - ones
            code = code * 2 + one
        return int(self.alphabet[code])

    def _path(self, token: int, to: int) -> tuple[list[int], int, int] | None:
        """The digits of a token, and the range that its occurrences before ``to`` have after the last plane."""
        found = np.flatnonzero(self.alphabet == token)
        if not len(found):
            return None
        digits = [int(found[0]) >> d & 1 for d in reversed(range(len(self.planes)))]
        start = 0
        for plane, one in enumerate(digits):
            before, until = self._ones(plane, start), self._ones(plane, to)
            start, to = (self._zeros(plane) + before, self._zeros(plane) + until) if one else (start - before, to - until)
        return digits, start, to

    def count(self, token: int, to: int | None = None) -> int:
        """Occurrences of a token before a position (default: in the shard)."""
        path = self._path(token, self.n if to is None else to)
        return path[2] - path[1] if path else 0

    def find(self, token: int, nth: int) -> int | None:
        """The position of the nth occurrence (from 0) of a token, or None."""
        path = self._path(token, self.n)
        if path is None or nth >= path[2] - path[1]:
            return None
        at = path[1] + nth
        for plane in reversed(range(len(self.planes))):
            one = path[0][plane]
            wanted = at - self._zeros(plane) if one else at
            low, high = 0, self.n  # the first position with more than `wanted` such bits up to it
            while low < high:
                mid = (low + high) // 2
                ones = self._ones(plane, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > wanted else (mid + 1, high)
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """All tokens, from the last plane up."""
        level = np.zeros(self.n, np.uint32 if len(self.alphabet) > 1 << 16 else np.uint16)
        for digit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n).astype(bool)
            zeros = self.n - int(ones.sum())
            above = np.empty_like(level)
            above[~ones] = level[:zeros]
            above[ones] = level[zeros:] | (1 << digit)
            level = above
        return self.alphabet[level]


def write_token_shards(docs: DataFrame, spec: str, end_token: int, path: str, shard_bytes: int = BLOCK_BYTES) -> None:
    """Encode ``docs`` (doc_id, text), close each document with ``end_token`` and write one file a shard."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(spec)
    ordered = docs.select("doc_id", F.col("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    out = pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                     ("alphabet", pa.binary()), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])

    def run(batches):
        table, shard = word_table(shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for part in blocks(batch.column(1), shard_bytes):
                flat, starts = table.encode(part)
                matrix = WaveletMatrix.build(np.insert(flat, starts[1:], end_token))
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "n_tokens": matrix.n, "doc_ids": batch.column(0).slice(at, len(part)), "doc_tokens": np.diff(starts) + 1,
                    "alphabet": matrix.alphabet.tobytes(), "planes": [x.tobytes() for x in matrix.planes],
                    "ranks": [x.tobytes() for x in matrix.ranks]}], schema=out)
                shard, at = shard + 1, at + len(part)

    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (tokens before it in all files), n_tokens, tokens (packed ids)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # Two steps of running sums: over the shards of each writing task, and over the tasks' totals.
    sizes = shards.select("shard", F.shiftright("shard", 32).alias("task"), "n_tokens")
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("n")).select(
        "task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("tokens_before"))
    starts = sizes.join(tasks, "task").select("shard", (
        F.col("tokens_before") + F.sum("n_tokens").over(Window.partitionBy("task").orderBy("shard")) - F.col("n_tokens")).alias("tokens_before"))

    def run(batches):
        for batch in batches:
            for x in batch.to_pylist():
                flat = WaveletMatrix(x["n_tokens"], x["alphabet"], x["planes"], x["ranks"]).tokens().astype("<u4")
                lengths = np.array(x["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array([x["shard"]] * len(ends)), pa.array(x["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                    pa.array([flat[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())],
                    names=["shard", "doc_id", "at", "n_tokens", "tokens"])

    documents = shards.mapInArrow(run, "shard long, doc_id long, at long, n_tokens long, tokens binary")
    return documents.join(starts, "shard").select("doc_id", (F.col("tokens_before") + F.col("at")).alias("start"), "n_tokens", "tokens")


def document_token_positions(spark: SparkSession, root: str, tokenizer_dir: str | None = None, end_token: int = 2) -> DataFrame:
    """Write all documents as token shards, read them back, and give each document's place and checksum."""
    path = work_dir(spark, "token-shards")
    write_token_shards(read_input(spark, root, "documents"), tokenizer_json(tokenizer_dir), end_token, path)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
