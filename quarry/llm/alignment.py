"""Where the tokens of two tokenizers meet in the same text.

Tokens of both tokenizers cover the same bytes. An incidence matrix, kept as
compressed sparse rows, says which bytes each token covers. The product of one
with the other's transpose, built row by row (Gustavson, 1978), has an entry
for every two tokens that overlap. Offsets where tokens of both end cut a text
into groups, and the product of token-group incidences links the tokens that
share a group.

Neither tokenizer joins what stands before a space or line feed to what follows,
so a text is aligned as its pieces between these, and tasks remember the pieces
seen before.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import staged, table
from quarry.llm.tokens import PATTERN

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A space or line feed, all white space after it, and the word up to the next place of this kind.
_PIECE = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
REMEMBERED_CHARACTERS = 5_000_000
#: Links looked up by a broadcast; any others are joined by a shuffle.
FREQUENT_LINKS = 50_000
SLICE = 128

Rows = tuple[np.ndarray, np.ndarray]


def incidence(columns: np.ndarray, widths: np.ndarray) -> Rows:
    """Sparse rows (starts, columns); row k has the next ``widths[k]`` of the columns."""
    return np.concatenate([[0], np.cumsum(widths)]), columns


def transposed(rows: Rows, width: int) -> Rows:
    starts, columns = rows
    owners = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return incidence(owners[np.argsort(columns, kind="stable")], np.bincount(columns, minlength=width))


def row_products(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the entries of left times right: each row gathers the right rows that its columns name."""
    widths = np.diff(right[0])[left[1]]
    owner = np.repeat(np.repeat(np.arange(len(left[0]) - 1), np.diff(left[0])), widths)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(widths) - widths, widths)
    column = right[1][np.repeat(right[0][left[1]], widths) + within]
    order = np.lexsort([column, owner])
    owner, column = owner[order], column[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (np.diff(owner) != 0) | (np.diff(column) != 0)
    return owner[fresh], column[fresh]


def overlaps(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping tokens of two tokenizations of the same bytes, given by their tokens' lengths."""
    covered = np.arange(first.sum())
    return row_products(incidence(covered, first), transposed(incidence(covered, second), len(covered)))


def groups_of(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's group, for both tokenizations; a group ends where tokens of both end."""
    ends = np.cumsum(first), np.cumsum(second)
    cuts = np.intersect1d(*ends, assume_unique=True)
    return np.searchsorted(cuts, ends[0]), np.searchsorted(cuts, ends[1])


def shared_groups(first: np.ndarray, second: np.ndarray) -> tuple[Rows, Rows]:
    """Token-group incidence of the first tokenization and group-token incidence of the second, ready for ``row_products``."""
    a, b = groups_of(first, second)
    return incidence(a, np.ones_like(a)), transposed(incidence(b, np.ones_like(b)), int(a[-1]) + 1 if len(a) else 0)


def byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, as characters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner(dict):
    """Text piece to its alignment: (groups, packed links, packed counts), or None where a tokenizer changes the bytes."""

    def __init__(self, byte_json: str, piece_model: bytes):
        super().__init__()
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        alphabet, vocabulary = byte_alphabet(), json.loads(byte_json)["model"]["vocab"]
        ranks = {bytes(alphabet[c] for c in token): k for token, k in vocabulary.items() if all(c in alphabet for c in token)}
        self.first = Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=piece_model)
        self.first_bytes = {k: token for token, k in ranks.items()}
        ids = range(self.second.get_piece_size())
        self.second_bytes = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode()
                             for k, p in zip(ids, map(self.second.id_to_piece, ids))]
        self.held = 0

    def of_texts(self, texts: list[str | None]) -> list[list[tuple | None]]:
        """The alignments of each text's pieces, in order."""
        cut = [_PIECE.findall(" " + t) if t else [] for t in texts]
        if self.held > REMEMBERED_CHARACTERS:
            self.clear()
            self.held = 0
        new = [p for p in {p for pieces in cut for p in pieces} if p not in self]
        self.held += sum(map(len, new))
        # White space at the end of a text must not meet the next piece.
        self.learn([p for p in new if not p[-1].isspace()])
        for piece in new:
            if piece[-1].isspace():
                self.learn([piece])
        return [[self[p] for p in pieces] for pieces in cut]

    def learn(self, pieces: list[str]) -> None:
        """Aligns all pieces as one text. Where a tokenizer changes that text, halves are tried, down to single pieces."""
        if not pieces:
            return
        text = "".join(pieces)
        # The piece tokenizer puts a space before what it is given. A line feed keeps it apart, and both tokens are dropped.
        a, b = self.first.encode_ordinary(text), self.second.encode("\n" + text)[2:]
        of_a, of_b = [self.first_bytes[k] for k in a], [self.second_bytes[k] for k in b]
        if not b"".join(of_a) == text.encode() == b"".join(of_b):
            if len(pieces) == 1:
                self[text] = None
            else:
                self.learn(pieces[:len(pieces) // 2])
                self.learn(pieces[len(pieces) // 2:])
            return
        lengths = np.array([*map(len, of_a)]), np.array([*map(len, of_b)])
        ends = np.cumsum([len(p.encode()) for p in pieces])
        rows, columns = overlaps(*lengths)
        links = np.array(a, np.int64)[rows] << 32 | np.array(b, np.int64)[columns]
        by_group, to_tokens = shared_groups(*lengths)
        in_a, in_b = (np.bincount(g) for g in groups_of(*lengths))
        groups = [f"{','.join(map(str, a[i - m:i]))}|{','.join(map(str, b[j - n:j]))}"
                  for i, m, j, n in zip(accumulate(in_a.tolist()), in_a.tolist(), accumulate(in_b.tolist()), in_b.tolist())]
        last_a, last_b = (np.searchsorted(np.cumsum(x), ends, "right") for x in lengths)
        shared = np.concatenate([[0], np.cumsum(np.diff(to_tokens[0])[by_group[1]])])
        upto = np.stack([last_a, last_b, by_group[1][last_a - 1] + 1, np.searchsorted(rows, last_a), shared[last_a]], 1)
        counts = np.diff(upto, axis=0, prepend=0)
        start = [0] * 5
        for piece, end, count in zip(pieces, upto.tolist(), counts):
            self[piece] = ";".join(groups[start[2]:end[2]]), links[start[3]:end[3]].tobytes(), count.tobytes()
            start = end


SHAPE = ("n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string, "
         "link array<long>, times array<long>")


def aligned(docs: DataFrame, byte_json: str, piece_model: bytes) -> DataFrame:
    """Token, group and link counts of every text, a digest of its groups, and its different links with their numbers.

    A link is first id * 2**32 + second id.
    """
    names = [x.split()[0] for x in SHAPE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_json, piece_model)
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                part, out = batch.slice(low, SLICE), []
                for pieces in aligner.of_texts(part["text"].to_pylist()):
                    if not pieces or None in pieces:
                        out.append((0, 0, 0, 0, 0, "", [], []))
                        continue
                    groups, links, counts = zip(*pieces)
                    link, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
                    out.append((*np.frombuffer(b"".join(counts), np.int64).reshape(-1, 5).sum(0).tolist(),
                                hashlib.sha256(";".join(groups).encode()).hexdigest(), link, times))
                kinds = [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(list(c), k) for c, k in zip(zip(*out), kinds))], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SHAPE}")


def align_tokenizers(docs: DataFrame, byte_json: str, piece_model: bytes) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer overlap in every text of ``docs`` (doc_id, text).

    Both encode a space and the text. n_a, n_b: tokens of each. n_groups: parts
    of the text between offsets where tokens of both end; groups_sha256 is the
    digest of their ids. n_links: overlapping tokens; n_group_links: tokens in
    the same group. A link's count is how often the two ids overlap in all
    texts; count_sum adds it up over the text's links, and n_best counts the
    links with the highest count of their second id. Null and empty texts, and
    those that a tokenizer does not give back byte by byte, have no tokens.
    """
    texts = staged(aligned(docs, byte_json, piece_model).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = texts.select("row", F.explode(F.arrays_zip("link", "times")).alias("l")).select("row", "l.link", "l.times")
    counted = staged(links.groupBy("link").agg(F.sum("times").alias("count"))
                     .withColumn("second", F.col("link").bitwiseAND((1 << 32) - 1)), "link-counts")
    highest = counted.groupBy("second").agg(F.max("count").alias("highest"))
    known = staged(counted.join(highest, "second").select("link", "count", (F.col("count") == F.col("highest")).alias("best")), "links")
    frequent = F.broadcast(staged(known.orderBy(F.desc("count"), "link").limit(FREQUENT_LINKS), "frequent-links"))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    sums = summed(links.join(frequent, "link")).unionByName(summed(links.join(frequent, "link", "left_anti").join(known, "link")))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.drop("link", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256", "n_group_links")


def token_alignment(spark: SparkSession, root: str, vocabularies: str | None = None) -> DataFrame:
    """Token overlaps of all documents; ``vocabularies`` is the tokenizers' folder, by default that named by TOKENIZER_DIR."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as first, open(os.path.join(folder, PIECE_FILE), "rb") as second:
        return align_tokenizers(table(spark, root, "documents"), first.read(), second.read())
