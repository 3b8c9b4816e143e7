"""Byte-level BPE: texts to token ids and back, with the ranks of a public vocabulary file.

Every distinct word is folded once per task: it starts as single bytes, and
the adjacent pair whose union has the lowest rank is merged until no union has
a rank. All later occurrences are a lookup. Decoding joins the byte piece of
every id. The rank map has a fixed size and travels with the task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import table

#: How the vocabulary's texts were split into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED_WORDS = 250_000
SLICE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte piece to rank, from a file of lines "base64-piece rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def fold_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: merges by ascending rank, every place of the best pair from left to right."""
    rank, none = ranks.get, len(ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [rank(a + b, none) for a, b in pairwise(parts)]
    while pairs and (best := min(pairs)) < none:
        at = pairs.index(best)
        for _ in range(pairs.count(best)):
            try:
                at = pairs.index(best, at)
            except ValueError:  # an overlapping place went with the one before it
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], none)
    return [ranks[p] for p in parts]


class _Words(dict):
    """Word to its ids as little-endian 32-bit integers, folded when first seen."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        ids = [self.ranks[data]] if data in self.ranks else fold_word(data, self.ranks)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = np.array(ids, "<u4").tobytes()
        return self[word]


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """doc_id, ids and decoded of every document.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers.
    ``decoded`` joins the pieces they stand for, so that a caller can compare
    it with the text. A task holds a few hundred results at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, words = regex.compile(pattern), _Words(ranks)
        pieces = {rank: piece for piece, rank in ranks.items()}
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                part = batch.slice(low, SLICE)
                ids = [b"".join(map(words.__getitem__, split.findall(x.as_py() or ""))) for x in part["text"]]
                decoded = [decode(x, pieces) for x in ids]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")


def decode(ids: bytes, pieces: dict[int, bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokenized(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 and ids of every document. Null and empty texts have no tokens.

    ``ids`` is packed as by ``encode``. ``vocabulary`` is the path of a rank
    file; by default byte_bpe_50k.tiktoken in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encode(docs, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of all documents."""
    return tokenized(table(spark, root, "documents")).drop("ids")


def tokenize_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the given documents with their number and digests, a row for each."""
    return tokenized(docs)
