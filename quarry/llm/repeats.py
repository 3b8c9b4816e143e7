"""Removing passages of 50 or more words that an earlier document already holds.

Anchors find the repeats. Each document is cut into non-overlapping blocks; an
index of blocks is probed with the windows that start at every word, and hits
are extended to whole repeats by comparing all 50-word windows around them.

Neither index nor probes need every block. A shared window of 50 words holds 16
whole three-word blocks of the reference document. Of the first 12, the one with
the smallest hash serves as anchor, keyed by the 15 words from there on. The
other document has the same words, so the same place is smallest among the
windows 3, 6, ... words around it. Only such places are indexed and probed: one
word in seven, without missing a repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import table
from quarry.llm.wordhash import grams, hashed_texts

LENGTH = 50
BLOCK = 3
KEY_BLOCKS = 5


def anchor_places(blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray, choice: int, span: int) -> np.ndarray:
    """Which block hashes are smallest among ``choice`` blocks in a row, starting at any word.

    ``starts`` are the words where the blocks begin and ``ends`` the ends of
    their texts; rows of blocks count if ``span`` words from their start lie
    within the text.
    """
    n = len(blocks)
    shifts = range(1, min(choice, math.ceil(n / BLOCK)))  # in fewer words no further block begins
    least = blocks.copy()
    for k in shifts:
        least[:n - BLOCK * k] = np.minimum(least[:n - BLOCK * k], blocks[BLOCK * k:])
    least[starts + span > ends] = 0
    most = least.copy()
    for k in shifts:
        most[BLOCK * k:] = np.maximum(most[BLOCK * k:], least[:n - BLOCK * k])
    return most == blocks


def _runs(key: np.ndarray, text: np.ndarray, place: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by text, key and place, and the first and last of each run of equal keys at most ``reach`` words apart.

    Words said over and over give the same hash again and again; a run of them makes one row.
    """
    order = np.lexsort([place, key, text])
    key, text, place = key[order], text[order], place[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1]) | (np.diff(place) > reach)
    begins = np.flatnonzero(new)
    return order, begins, np.append(begins[1:], len(key))[:len(begins)] - 1


def _anchors(length: int):
    whole = (length - BLOCK + 1) // BLOCK
    choice = whole - KEY_BLOCKS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tickets = np.asarray(batch["ticket"])
            for first, offsets, hashes in hashed_texts(batch["text"]):
                end_of_text = np.repeat(offsets[1:], np.diff(offsets))
                # Block hashes of a row never mix texts: rows that would cross an end are not counted.
                padded = np.append(hashes, np.zeros(BLOCK - 1, np.uint64))
                blocks, starts = grams(padded, np.array([0, len(padded)]), BLOCK)
                place = np.flatnonzero(anchor_places(blocks | np.uint64(1), starts, end_of_text, choice, whole * BLOCK))
                keys, at = grams(hashes, offsets, KEY_BLOCKS * BLOCK)
                where = np.searchsorted(at, place)
                key, text = keys[where], np.searchsorted(offsets, place, "right") - 1
                order, begins, ends = _runs(key, text, place, length)
                key, text, word = key[order], text[order], (place - offsets[text])[order]
                indexed = np.logical_or.reduceat(word % BLOCK == 0, begins) if len(begins) else word == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[begins].view(np.int64)), pa.array(tickets[first + text[begins]]),
                     pa.array(word[begins].astype(np.int32)), pa.array(word[ends].astype(np.int32)), pa.array(indexed)],
                    ["anchor", "ticket", "word", "last", "indexed"])

    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tickets = batch["doc_id"], np.asarray(batch["ticket"])
            for first, offsets, hashes in hashed_texts(batch["text"]):
                found, starts = grams(hashes, offsets, length)
                near = np.zeros(len(hashes) + 1, np.int32)
                for k in range(len(offsets) - 1):
                    begin, last = (np.asarray(batch[c][first + k].values) for c in ("words", "lasts"))
                    np.add.at(near, offsets[k] + np.maximum(begin + KEY_BLOCKS * BLOCK - length, 0), 1)
                    np.add.at(near, offsets[k] + last + 1, -1)
                kept = np.cumsum(near)[starts] > 0
                found, starts = found[kept], starts[kept]
                text = np.searchsorted(offsets, starts, "right") - 1
                order, begins, ends = _runs(found, text, starts, length)
                found, text, word = found[order], text[order], (starts - offsets[text])[order].astype(np.int32)
                row = first + text[begins]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[begins].view(np.int64)), ids.take(pa.array(row)), pa.array(tickets[row]),
                     pa.array(word[begins]), pa.array(word[ends])], ["window", "doc_id", "ticket", "word", "last"])

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = [], [], []
            for text, begin, last in zip(batch["text"].cast(pa.binary()), batch["words"], batch["lasts"]):
                words = (text.as_py() or b"").split()  # at the same six characters as everywhere here
                total.append(len(words))
                if begin.is_valid:
                    change = np.zeros(len(words) + 1, np.int32)
                    np.add.at(change, np.asarray(begin.values), 1)
                    np.add.at(change, np.asarray(last.values) + length, -1)
                    words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
                gone.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, text, n_words and n_removed of every row of ``docs`` (doc_id, text).

    ``text`` keeps the words that no shared window covers, joined by a space. A
    window is shared if the same ``length`` words start in a document with a
    smaller doc_id; rows without doc_id come after all others and take nothing
    from each other. Windows are compared by 64-bit hashes, on the input alone.
    Null and short texts lose nothing.

    A passage that a third of all documents share is spread over its anchors
    and windows, each with one row per document, and groups are read in sorted
    order without being held in memory.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # One exchange of the texts serves both joins below. What they are joined with grows with the corpus, so it
    # is never broadcast.
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("ticket"))

    anchors = texts.mapInArrow(_anchors(length), "anchor long, ticket long, word int, last int, indexed boolean")
    group = Window.partitionBy("anchor").orderBy(F.desc("indexed"))
    hits = (anchors.withColumn("known", F.first("indexed").over(group.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("others", F.lag("ticket").over(group).isNotNull() | F.lead("ticket").over(group).isNotNull())
            .where("known and others").groupBy("ticket").agg(F.collect_list("word").alias("words"), F.collect_list("last").alias("lasts")))
    windows = (texts.join(hits.hint("merge"), "ticket").select("doc_id", "ticket", "text", "words", "lasts")
               .mapInArrow(_windows(length), f"window long, doc_id {kind}, ticket long, word int, last int"))
    earliest = F.first("doc_id").over(Window.partitionBy("window").orderBy(F.asc_nulls_last("doc_id"))
                                      .rowsBetween(Window.unboundedPreceding, 0))
    shared = (windows.withColumn("earliest", earliest)
              .where(F.coalesce(F.col("earliest") < F.col("doc_id"), F.col("earliest").isNotNull()))
              .groupBy("ticket").agg(F.collect_list("word").alias("words"), F.collect_list("last").alias("lasts")))
    return (texts.join(shared.hint("merge"), "ticket", "left").select("doc_id", "text", "words", "lasts")
            .mapInArrow(_cut(length), f"doc_id {kind}, text string, n_words long, n_removed long"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words kept and removed in every document."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
