"""Byte-pair encoding of whole texts with a published vocabulary, and decoding."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import Memo, lists, map_arrow, pieces, read_table, texts_of, tokenizer_path

# The public split pattern of byte-level vocabularies, with white space as Unicode defines it.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    free = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


class Vocabulary:
    """Merge ranks and token bytes of a byte-level tokenizer file, small enough to send with every task."""

    def __init__(self, description: dict):
        symbols = byte_symbols()
        ids, added = description["model"]["vocab"], description.get("added_tokens", [])
        self.first = [ids[s] for s in symbols]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b])
                       for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m
                                                     for m in description["model"]["merges"])}
        self.added = {x["content"]: x["id"] for x in added}
        value = {s: bytes([b]) for b, s in enumerate(symbols)}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, i in ids.items():
            self.tokens[i] = b"".join(value[c] for c in token)
        for token, i in self.added.items():
            self.tokens[i] = token.encode()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word.

        Neighbouring symbols wait in a priority queue by merge rank, then position.  A
        merge relinks the list around it; a queued pair whose symbols have changed since
        is stale and skipped.
        """
        ids = [self.first[b] for b in word]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            found = self.merges.get((ids[left], ids[right]))
            if found:
                heapq.heappush(queue, (found[0], left, ids[left], ids[right], found[1]))

        for i in range(end - 1):
            offer(i, i + 1)
        while queue:
            _, left, a, b, merged = heapq.heappop(queue)
            right = after[left]
            if ids[left] != a or right == end or ids[right] != b:
                continue
            ids[left], ids[right] = merged, -1
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [i for i in ids if i >= 0]

    def encoder(self):
        """A function from a text to its token ids as little-endian 32-bit integers."""
        words = Memo(lambda word: np.array(self.merge(word.encode()), "<i4").tobytes())
        split = regex.compile(SPLIT).findall
        plain = lambda text: b"".join(map(words.__getitem__, split(text)))
        if not self.added:
            return plain
        special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")

        def encode(text: str) -> bytes:
            if not special.search(text):
                return plain(text)
            return b"".join(np.array([self.added[part]], "<i4").tobytes() if part in self.added else plain(part)
                            for part in special.split(text))

        return encode


def encoded_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """An id column and a text column turned into the id column and ``ids``."""
    encoder = vocabulary.encoder()
    for batch in pieces(batches, 1):
        found = [encoder(t) for t in texts_of(batch.column(1))]
        ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists([len(x) // 4 for x in found], ids)],
                                         [batch.schema.names[0], "ids"])


def decoded_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """An id column and a column of token ids with the decoded ``text`` added."""
    token = vocabulary.tokens.__getitem__
    for batch in pieces(batches, 1, 1 << 20):
        ids = batch.column(1).fill_null([])
        values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        texts = [b"".join(map(token, values[a:b].tolist())).decode("utf-8", "replace")
                 for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.string())],
                                         [batch.schema.names[0], "ids", "text"])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``ids`` (array of int), one row per input row.

    A null text is encoded as the empty text, which has no tokens.  Strings of added
    tokens, such as an end-of-text mark, become their own token.  Other columns are
    ignored, repeated rows and null ids are kept.
    """
    rows = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    return map_arrow(rows, lambda batches: encoded_batches(batches, vocabulary),
                     f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id") -> DataFrame:
    """Add ``text`` to the columns of :func:`encode`: the vocabulary strings of the ids, put together.

    Null ids give the empty text; bytes that are no UTF-8 become replacement characters.
    """
    kind = encoded.schema[id_column].dataType.simpleString()
    return map_arrow(encoded.select(id_column, "ids"), lambda batches: decoded_batches(batches, vocabulary),
                     f"`{id_column}` {kind}, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """What :func:`decode` gives for the result of :func:`encode`, in one Python process a task instead of two."""
    rows = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return map_arrow(rows, lambda batches: decoded_batches(encoded_batches(batches, vocabulary), vocabulary),
                     f"`{id_column}` {kind}, ids array<int>, text string")


def token_digests(spark, folder: str) -> DataFrame:
    """Encode and decode every document; token counts and digests show that nothing is lost."""
    vocabulary = Vocabulary.load(tokenizer_path())
    rows = decode(encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
