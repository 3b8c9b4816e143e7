"""Scoring documents for toxicity without punishing neutral mentions of groups.

A logistic regression over the words a text contains and over their beginnings,
which inflected forms of one insult share; names of groups count only whole. It is trained with counterfactual
logit pairing (Garg et al., "Counterfactual Fairness in Text Classification
through Robustness", 2019): every labelled text that names a group is paired
with copies that name another group instead, and differences between their
scores are penalised. A group's name thus gains no weight of its own, however
often it stands in toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import table

#: Words naming groups of people, by what may stand for what.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer"),
    ("disabled", "blind", "deaf", "elderly", "young"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
#: Labelled rows and words used for training, at most.
TRAINING_ROWS = 20_000
VOCABULARY = 5_000
MIN_DOCUMENTS = 5
MIN_EVIDENCE = 20.0
PAIRING = 5.0
RIDGE = 1e-5
DECISION = 0.7
STEM_LENGTHS = (4, 5, 6, 7)
SLICE = 256
_LETTERS = re.compile(r"[^\W\d_]+")
_NAMES = frozenset(w for group in IDENTITY_TERMS for w in group)


def features_of(text: str | None) -> set[str]:
    """The distinct words of a text (runs of letters, lower case) and their beginnings, marked by a hyphen.

    Names of groups have no beginnings: those would carry weight that no swap of names evens out.
    """
    words = set(_LETTERS.findall((text or "").lower()))
    inflected = words - _NAMES
    return words.union(*({w[:length] + "-" for w in inflected if len(w) > length} for length in STEM_LENGTHS))


def labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """toxic and the features of every text, a few hundred texts at a time."""
    for batch in batches:
        for low in range(0, batch.num_rows, SLICE):
            part = batch.slice(low, SLICE)
            words = pa.array(([*features_of(x.as_py())] for x in part["text"]), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([part["toxic"].cast(pa.int32()), words], ["toxic", "words"])


def held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, never trained on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def telling_words(sample: DataFrame, size: int = VOCABULARY) -> DataFrame:
    """The words whose presence says most about the label, by the log-likelihood ratio; all identity terms if present."""
    counts = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("k")))
    share = sample.agg(F.avg("toxic")).scalar()

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    evidence = 2 * (part(F.col("k"), F.col("n") * share) + part(F.col("n") - F.col("k"), F.col("n") * (1 - share)))
    named = F.col("word").isin([w for group in IDENTITY_TERMS for w in group])
    return (counts.where(F.col("n") >= MIN_DOCUMENTS).withColumn("evidence", evidence)
            .where(named | (F.col("evidence") >= MIN_EVIDENCE))
            .orderBy(named.desc(), F.desc("evidence"), "word").limit(size).select("word"))


def swapped_pairs(texts: list[list[str]], column: dict[str, int]) -> np.ndarray:
    """(count, word, other word) for every swap of a group's name in a labelled text, as columns of the model.

    Names that the model does not know share the column after its words, which weighs nothing.
    """
    found: dict[tuple[int, int], int] = {}
    for group in IDENTITY_TERMS:
        known = {w for w in group if w in column}
        for words in texts:
            others = {column.get(w, len(column)) for w in group if w not in words}
            for term in known & set(words):
                for other in others:
                    pair = column[term], other
                    found[pair] = found.get(pair, 0) + 1
    return np.array([(n, a, b) for (a, b), n in found.items()], np.int64).reshape(-1, 3)


def fit(texts: list[list[str]], labels: np.ndarray, vocabulary: list[str], pairing: float = PAIRING,
        rounds: int = 600, rate: float = 0.05) -> tuple[dict[str, float], float]:
    """Word weights and intercept that minimise log loss, ridge and the squared score changes under swaps."""
    column = {w: k for k, w in enumerate(vocabulary)}
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    col = np.array([column[w] for t in texts for w in t], np.int64)
    swaps = swapped_pairs(texts, column)
    weight = np.zeros(len(vocabulary) + 2)  # of all words, of unknown names (fixed at 0), and the intercept
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    n = max(1, len(texts))
    for step in range(1, rounds + 1):
        logit = weight[-1] + np.bincount(row, weight[col], len(texts))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels
        slope = np.concatenate([np.bincount(col, error[row], len(vocabulary)), [0, error.sum()]]) / n
        slope[:-1] += RIDGE * weight[:-1]
        change = 2 * pairing * swaps[:, 0] * (weight[swaps[:, 1]] - weight[swaps[:, 2]]) / n
        np.add.at(slope, swaps[:, 1], change)
        np.add.at(slope, swaps[:, 2], -change)
        slope[-2] = 0
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return dict(zip(vocabulary, weight.tolist())), float(weight[-1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[dict[str, float], float]:
    """The model from at most ``rows`` labelled documents outside the held-out third, chosen by a hash of their ids."""
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")
              .mapInArrow(labelled_features, "toxic int, words array<string>"))
    vocabulary = sorted(x.word for x in telling_words(sample).collect())
    known = F.array(*map(F.lit, vocabulary)) if vocabulary else F.array().cast("array<string>")
    seen = sample.select("toxic", F.array_intersect("words", known).alias("words")).toArrow()
    return fit(seen["words"].to_pylist(), np.asarray(seen["toxic"], np.float64), vocabulary)


def scorer(weights: dict[str, float], intercept: float) -> Callable[[Column], Column]:
    """A function from a text column to its probability of being toxic."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            logits = [intercept + sum(sorted(weights[w] for w in features_of(x.as_py()) & weights.keys())) for x in batch]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(logits, np.float64), -30, 30))))

    return score


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict of every document. Null and empty texts get the score of a text without telling words."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    score = scorer(*train(docs, table(spark, root, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION).cast("int")))
