"""Fill-in-the-middle samples: a text cut in two places and put together in another order.

Where a text is cut depends on its number of tokens, a token being a word with the white
space before it. Counting them again in every copy of a passage is wasted work, so texts
are counted in chunks that a rolling hash of their content delimits: the same passage gives
the same chunks wherever it stands. A worker remembers what it found in a chunk, under the
chunk's whole content, so that a summary is never taken for another's:

* its characters,
* the words that begin in it, if white space went before,
* whether it begins and whether it ends inside a word.

The summaries of a text's chunks add up to its number of tokens and lead to the one chunk
in which each cut has to be looked for.

Only the places of the cuts come back from the workers. Spark's own functions put the
samples together and ``original_text`` takes them apart.

Defined results: a NULL text is an empty one, and an empty text stays as it is, as does one
that contains a mark; a NULL id counts as an empty one. Repeated rows give the same sample each."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_input
from wardflow.llm.tokens import blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The rolling hash covers as many bytes, and one place in ``CHUNK_BYTES`` ends a chunk.
WINDOW, CHUNK_BYTES = 32, 1024
#: Texts are hashed in blocks of about this size, and a worker remembers chunks of about this size together.
BLOCK_BYTES, REMEMBERED_BYTES = 4 << 20, 32 << 20
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
SPACE = b" \t\n\v\f\r"
#: Bytes that continue a character of UTF-8.
CONTINUING = bytes(range(0x80, 0xC0))
WORD = re.compile(rb"[ \t-\r]*[^ \t-\r]+")


def chunk_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks end in ``data``, which holds texts that begin at ``starts`` (the end of the last one included)."""
    rolling = BYTE_VALUES[data]
    width = 1
    while width < WINDOW:  # the hash of twice as many bytes from two neighbours
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    hit = rolling >> np.uint32(22) == 0  # the high bits depend on the whole window
    hit[1:] &= ~hit[:-1]  # a long run of one letter is not cut at every place
    ends = np.flatnonzero(hit) + 1
    begun = starts[np.searchsorted(starts, ends, side="left") - 1]
    return np.union1d(ends[ends - begun >= WINDOW], starts[1:])


class ChunkMemory:
    """Counts tokens by chunk and remembers the chunks."""

    def __init__(self, most: int = REMEMBERED_BYTES):
        self.most, self.size = most, 0
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}

    def summary(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        """Characters, words, and whether the chunk begins and ends inside a word."""
        found = self.known.get(chunk)
        if found is None:
            found = len(chunk.translate(None, CONTINUING)), len(chunk.split()), chunk[0] not in SPACE, chunk[-1] not in SPACE
            if self.size > self.most:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found

    def texts(self, texts: pa.Array) -> Iterator[TextTokens]:
        """The tokens of each text, none for NULL."""
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        for part in blocks(texts, BLOCK_BYTES):
            starts = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
            data = memoryview(part.buffers()[2] or b"")[starts[0]:starts[-1]]
            starts = starts - starts[0]
            ends = chunk_ends(np.frombuffer(data, np.uint8), starts) if len(data) else starts[:0]
            lasts = np.searchsorted(ends, starts, side="right")
            for i in range(len(part)):
                mine = ends[lasts[i]:lasts[i + 1]].tolist()
                edges = [int(starts[i]), *(mine if starts[i] < starts[i + 1] else [])]
                yield TextTokens(bytes(data[starts[i]:starts[i + 1]]), [x - edges[0] for x in edges], self)


class TextTokens:
    """A text's number of tokens ``n`` and the places between them, from its chunks."""

    def __init__(self, text: bytes, edges: list[int], memory: ChunkMemory):
        self.text, self.edges = text, edges
        self.characters, self.begun, self.inside = [0], [0], [False]  # before each chunk; inside: of a word
        for a, b in itertools.pairwise(edges):
            characters, words, starts_inside, ends_inside = memory.summary(text[a:b])
            self.characters.append(self.characters[-1] + characters)
            self.begun.append(self.begun[-1] + words - (starts_inside and self.inside[-1]))
            self.inside.append(ends_inside)
        self.n = self.begun[-1] + (len(text) > 0 and not self.inside[-1])  # white space at the end is a token

    def characters_before(self, token: int) -> int:
        """The length of the first ``token`` tokens in characters."""
        if token == 0 or token == self.n:
            return self.characters[-1] if token else 0
        chunk = int(np.searchsorted(self.begun, token)) - 1  # in which the last of them begins
        at = self.edges[chunk]
        ahead = token - self.begun[chunk] + (self.inside[chunk] and self.text[at] not in SPACE)
        end = next(itertools.islice(WORD.finditer(self.text, at), ahead - 1, None)).end()
        return self.characters[chunk] + len(self.text[at:end].translate(None, CONTINUING))


def dice(seed: int, key: int | None) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the id only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return np.frombuffer(digest, ">u4", 4).tolist()


PLACES = "struct<n: long, form: string, prefix_chars: long, middle_chars: long>"
_memory = ChunkMemory()  # of a worker; it lives on between tasks


def cut_places(key: Column, text: Column, seed: int, rate: int, suffix_first: int) -> Column:
    """Number of tokens, form, and the lengths of prefix and middle in characters."""
    marks = re.compile("|".join([PREFIX, SUFFIX, MIDDLE]).encode())

    def run(keys: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for key, tokens in zip(keys.to_pylist(), _memory.texts(texts)):
            *cuts, whether, which = dice(seed, key)
            if not tokens.text or whether % 100 >= rate or marks.search(tokens.text):
                out.append((tokens.n, "plain", None, None))
                continue
            first, second = (tokens.characters_before(x) for x in sorted(x % (tokens.n + 1) for x in cuts))
            out.append((tokens.n, "spm" if which % 100 < suffix_first else "psm", first, second - first))
        columns = zip(*out) if out else [[]] * 4
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["n", "form", "prefix_chars", "middle_chars"])

    return F.arrow_udf(run, PLACES).asNondeterministic()(key, text)  # evaluated once, not for each field


def infilling_samples(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, n (tokens), form, prefix_chars, middle_chars and the sample of every text.

    Of all texts, ``rate`` per cent are cut, and of those ``suffix_first`` per cent have the form 'spm':
    suffix, prefix, middle. The others have the form 'psm'; texts left as they are have the form 'plain'."""
    places = cut_places(F.col(key), F.col(text), seed, rate, suffix_first)
    cut = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"), places.alias("__places")).select(key, "__text", "__places.*")
    after = F.col("prefix_chars") + F.col("middle_chars")
    prefix = F.concat(F.lit(PREFIX), F.substring("__text", F.lit(1), F.col("prefix_chars").cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("__text", (F.col("prefix_chars") + 1).cast("int"), F.col("middle_chars").cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("__text", (after + 1).cast("int"), F.length("__text")))
    sample = F.when(F.col("form") == "plain", F.col("__text")).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    return cut.select(key, "n", "form", "prefix_chars", "middle_chars", sample.alias("sample"))


def original_text(sample: Column, form: Column) -> Column:
    """The text that a sample was made of."""
    parts = F.split(sample, "|".join([PREFIX, SUFFIX, MIDDLE]))  # the first one is empty
    return F.when(form == "plain", sample).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))


def document_infilling_digests(spark: SparkSession, root: str) -> DataFrame:
    """Cut places of every document, with digests of its sample and of the text restored from it."""
    samples = infilling_samples(read_input(spark, root, "documents"))
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("sample", 256).alias("output_sha256"),
                          F.sha2(original_text(F.col("sample"), F.col("form")), 256).alias("restored_sha256"))
