"""How the vocabulary of each source of documents departs from its language and from the other sources.

Every task folds whole documents into stripes held in memory: for each term of
a language, the documents that have it and its occurrences by source. Full
tables of stripes are spilled, and stripes of one term are merged by a shuffle.
From the merged stripes tasks compute the divergences directly, adding up the
values of source pairs before they leave the task.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.common import staged, table

#: In UTF-8: letters A to Z, and all bytes of characters beyond ASCII.
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_BREAK = re.compile(rb"[^A-Za-z\x80-\xff]")
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Counts of a task before its stripes are spilled, and terms packed into one message.
HELD_COUNTS = 1_500_000
PACKED = 10_000
PIECE = 1 << 20

STRIPE = "lang string, term string, documents long, counts map<string,long>"


def term_stripes(docs: DataFrame) -> DataFrame:
    """Stripes (lang, term, documents, counts by source) of ``docs`` (text, lang, source), to be merged by lang and term.

    The empty term lists the sources that occur, with counts of 0.
    """
    kinds = [pa.string(), pa.string(), pa.int64(), pa.map_(pa.string(), pa.int64())]

    def spill(found: dict, counts: dict) -> Iterator[pa.RecordBatch]:
        for lang, documents in found.items():
            sources = [(s, c) for (x, s), c in counts.items() if x == lang]
            stripes = defaultdict(list)
            for source, terms in sources:
                for term, n in terms.items():
                    stripes[term].append((source, n))
            rows = [("", 0, [(s, 0) for s, _ in sources])]
            rows += [(term.decode(), documents[term], stripe) for term, stripe in stripes.items()]
            for low in range(0, len(rows), PACKED):
                columns = [*zip(*rows[low:low + PACKED])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip([[lang] * len(columns[0]), *columns], kinds)],
                    ["lang", "term", "documents", "counts"])
        found.clear()
        counts.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for text, lang, source in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist()):
                data, seen = text.as_buffer().to_pybytes() if text.is_valid else b"", set()
                counted, at = counts[lang, source], 0
                while at < len(data):
                    # Long texts are read piece by piece, each ending at a byte that no term holds.
                    cut = _BREAK.search(data, at + PIECE)
                    end = cut.start() if cut else len(data)
                    terms = _TERM.findall(data[at:end].lower())
                    counted.update(terms)
                    seen.update(terms)
                    at = end
                found[lang].update(seen)
            if sum(map(len, counts.values())) > HELD_COUNTS:
                yield from spill(found, counts)
        yield from spill(found, counts)

    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return filled.mapInArrow(run, STRIPE)


def merged_stripes(stripes: DataFrame) -> DataFrame:
    """One stripe of each lang and term, with ``counts`` as an array of (source, n)."""
    cells = F.concat(F.map_entries("counts"), F.array(F.struct(F.lit(None).cast("string").alias("key"), F.col("documents").alias("value"))))
    # Dealt once by lang and term; both groupings then work within their partition.
    return (stripes.repartition("lang", "term").select("lang", "term", F.explode(cells).alias("cell"))
            .groupBy("lang", "term", F.col("cell.key").alias("source")).agg(F.sum("cell.value").alias("n"))
            .groupBy("lang", "term").agg(
                F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"),
                F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n"))).alias("counts")))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), by long division, so exact for totals to 2**53."""
    left, whole, out = counts + 2, totals + 2 * terms, np.zeros_like(counts)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """One term's part of the triangular discrimination of two distributions, rounded down."""
    return (p - q) ** 2 // (p + q)


def _diverge(top: int):
    """Stripes to partial values of source pairs, and each batch's most telling terms of every source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, tuple[list[str], np.ndarray]] = {}
        for batch in batches:
            langs, out = np.array(batch["lang"].to_pylist(), object), []
            for lang in dict.fromkeys(langs.tolist()):
                rows = batch.take(np.flatnonzero(langs == lang))
                groups = rows["groups"][0].as_py()
                sources, totals = [g["source"] for g in groups], np.array([g["total"] for g in groups], np.int64)
                names, summed = pairs.setdefault(lang, (sources, np.zeros((len(sources),) * 2, np.int64)))
                column = {s: k for k, s in enumerate(names)}
                totals = totals[np.argsort([column[s] for s in sources])]
                rows = rows.filter(pa.compute.not_equal(rows["term"], ""))
                step = max(1, HELD_COUNTS // len(names))
                for part in (rows.slice(low, step) for low in range(0, len(rows), step)):
                    terms, cells = part["term"].to_pylist(), part["counts"].flatten()
                    counts = np.zeros((len(terms), len(names)), np.int64)
                    owner = np.repeat(np.arange(len(terms)), pa.compute.list_value_length(part["counts"]))
                    counts[owner, [column[s] for s in cells.field("source").to_pylist()]] = cells.field("n")
                    kept = part["terms"][0].as_py()
                    p, q = shares(counts, totals, kept), shares(counts.sum(1), totals.sum(), kept)[:, None]
                    for k in range(len(names)):
                        summed[k] += apart(p[:, k:k + 1], p).sum(0)
                    values, by_name = apart(p, q), np.empty(len(terms), np.int64)
                    by_name[sorted(range(len(terms)), key=terms.__getitem__)] = np.arange(len(terms))
                    for k, source in enumerate(names):
                        over = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > q[:, 0]))
                        best = over[np.lexsort([by_name[over], -values[over, k]])[:top]]
                        out += [(lang, source, "term", terms[t], int(values[t, k])) for t in best]
            yield _rows(out)
        for lang, (names, summed) in pairs.items():
            for source, values in zip(names, summed.tolist()):
                yield _rows([(lang, source, "pair", other, v) for other, v in zip(names, values) if other != source])

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.string()] * 4 + [pa.int64()])],
                                      ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: how far the sources of ``docs`` (text, lang, source) lie apart.

    Terms are runs of letters A to Z, in lower case, and characters beyond
    ASCII. A language keeps the terms of at least ``min_documents`` of its
    documents. Shares of a source count every kept term twice more than it
    occurs. Part "pair" compares a source with every other of its language,
    over all kept terms; part "term" lists the up to ``top`` terms that set it
    apart most from its language. Rank 1 is the highest value, ties by item.
    Null columns count as empty strings; a source without terms is compared too.
    """
    merged = staged(merged_stripes(term_stripes(docs)).where((F.col("documents") >= min_documents) | (F.col("term") == "")), "stripes")
    totals = (merged.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
              .groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("groups")))
    kept = merged.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"))
    # As large as the list of sources; Spark broadcasts it only below its own limit.
    groups = staged(totals.join(kept, "lang"), "source-totals")
    values = merged.drop("documents").join(groups, "lang").mapInArrow(
        _diverge(top), "lang string, source string, part string, item string, value long")
    values = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = values.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of every source of the documents from its language and from the other sources."""
    return source_divergence(table(spark, root, "documents"))
