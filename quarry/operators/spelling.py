"""Similarity join of short texts by edit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
#: Hashes computed at once.
AT_ONCE = 1 << 20


def remainder_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of what is left of texts of one length after taking out none, one or two characters.

    ``letters`` has a row of code points for every text. A text's hash is the sum of its characters' values,
    each times a power of ``BASE``. So that of a remainder follows from three stretches of the whole text.
    """
    count, n = letters.shape
    back = np.uint64(pow(BASE, -1, 1 << 64))
    value = (letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    powers = np.array([pow(BASE, k, 1 << 64) for k in range(n)], np.uint64)
    upto = np.zeros((count, n + 1), np.uint64)
    np.cumsum(value * powers, axis=1, out=upto[:, 1:])
    whole, one, (i, j) = upto[:, n:], np.arange(n), np.triu_indices(n, 1)
    once = upto[:, one] + (whole - upto[:, one + 1]) * back
    twice = upto[:, i] + ((upto[:, j] - upto[:, i + 1]) + (whole - upto[:, j + 1]) * back) * back
    return np.concatenate([whole, once, twice], axis=1)


def _remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The id of each text with the hashes of its remainders, each once."""
    for batch in batches:
        lengths, ids = np.asarray(pc.utf8_length(batch["text"])), np.asarray(batch["id"])
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            step = max(1, AT_ONCE // (1 + n + n * (n - 1) // 2))
            for low in range(0, len(rows), step):
                some = rows[low:low + step]
                text = "".join(batch["text"].take(pa.array(some)).to_pylist())
                rest = np.sort(remainder_hashes(np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(some), n)), axis=1)
                first = np.ones(rest.shape, bool)
                first[:, 1:] = rest[:, 1:] != rest[:, :-1]
                row, at = np.nonzero(first)
                yield pa.record_batch({"id": pa.array(ids[some[row]]), "rest": pa.array(rest[row, at].view(np.int64))})


def misspelt_pairs(texts: DataFrame, column: str) -> DataFrame:
    """All pairs of different texts within one or two edits: ``a`` < ``b`` and ``edits``.

    An edit inserts, removes or replaces one character. Texts within two edits
    have a common remainder after taking at most two characters out of each, so an
    equi-join on the hashes of all remainders misses none, wherever the edits are. Parts that
    many texts share, like a mail domain, bring no candidates, as a remainder is nearly the whole text.
    A text of n characters has about n * n / 2 remainders: meant for names and addresses, not for prose.
    NULL takes no part; repeated texts count once.
    """
    distinct = (texts.where(F.col(column).isNotNull()).select(F.col(column).alias("text")).distinct()
                .withColumn("id", F.xxhash64("text")))
    rest = distinct.mapInArrow(_remainders, "id long, rest long")
    # Only numbers are compared and shuffled; the texts come back for the candidates.
    # Nearly all remainders belong to one text: one sort finds the others, where joining all remainders with themselves sorts twice.
    shared = rest.withColumn("texts", F.count("*").over(Window.partitionBy("rest"))).where(F.col("texts") > 1)
    groups = shared.groupBy("rest").agg(F.collect_list("id").alias("ids"))
    near = (groups.select("ids", F.explode("ids").alias("id_a")).select("id_a", F.explode("ids").alias("id_b"))
            .where(F.col("id_a") < F.col("id_b")).distinct())
    for side in ("a", "b"):
        near = near.join(distinct.select(F.col("id").alias(f"id_{side}"), F.col("text").alias(side)), f"id_{side}")
    edits = F.levenshtein("a", "b", 2)  # -1 beyond two
    return (near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), edits.alias("edits"))
            .where(F.col("edits") > 0))
