"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected in any language.

Each text is measured by a few signals, larger meaning worse. A fixed list of
cutoffs per signal is then tested on labelled good documents, language by
language. A cutoff is used only if the exact binomial test shows, at the
stated confidence and after correction for the number of cutoffs tried, that
it rejects less than the allowed share of good documents. Where the labels are
too few to show this, the signal rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import GAP_CHARACTERS, carried, let, restored, staged, table, words

WINDOW = 8
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Cutoffs tried per signal, from strict to lenient.
CUTOFFS = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0],
    "exclamations_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0],
    "repeated_word_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25],
    "repeated_line_share": [0.05, 0.1, 0.2, 0.3, 0.5, 0.7],
    "repeats_in_a_row": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7],
}
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95


def repeated_word_count(tokens: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that the text holds at least twice.

    Windows are compared by 64-bit hashes. Texts without a repeated window
    stop after the distinct count; only the others sort their windows.
    """
    starts = F.when(F.size(tokens) >= width, F.sequence(F.lit(1), F.size(tokens) - (width - 1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, F.lit(width))))

    def covered(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        repeated = let(pairs, lambda p: F.filter(p, lambda x, k: (
            F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False)))))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda a, at: F.struct((a["n"] + F.least(F.lit(width), at - a["last"])).alias("n"), at.alias("last")),
            lambda a: a["n"])

    return F.coalesce(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``measured``: a struct of counts over the whole text (null: no words).

    Fields: n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    repeated 8-word windows), and n_lines, n_exclamations, n_same_as_previous,
    which only feed the signals.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def without(characters: str) -> Column:
        return F.length(F.translate(text, characters, ""))

    def counts(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(GAP_CHARACTERS)) != "")
        same = F.aggregate(w, F.struct(F.lit(0).alias("n"), F.lit("").alias("last")),
                           lambda a, x: F.struct((a["n"] + (x == a["last"]).cast("int")).alias("n"), x.alias("last")),
                           lambda a: a["n"])
        return let(lines, lambda ls: F.struct(
            F.size(w).cast("long").alias("n_words"),
            without(GAP_CHARACTERS).cast("long").alias("word_chars"),
            (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            repeated_word_count(w).alias("n_repeat_words"),
            F.size(ls).cast("long").alias("n_lines"),
            (F.length(text) - without("!")).cast("long").alias("n_exclamations"),
            same.cast("long").alias("n_same_as_previous")))

    return docs.withColumn("measured", let(words(text), counts))


def signals() -> dict[str, Column]:
    m = F.col("measured")
    n = F.greatest(m["n_words"], F.lit(1))
    return {
        "symbols_per_word": m["n_symbols"] / n,
        "exclamations_per_word": m["n_exclamations"] / n,
        "repeated_word_share": m["n_repeat_words"] / n,
        "repeated_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "repeats_in_a_row": m["n_same_as_previous"] / n,
    }


def log_factorial(n: Column) -> Column:
    """ln(n!) to double precision: summed for n < 16, Stirling's series above."""
    x = n.cast("double") + 1
    series = ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5))))
    return F.when(n < 16, F.log(F.factorial(F.least(n, F.lit(16)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most k of n) for success probability ``p``, where k lies below the mean n p; else 1.

    Terms are added from k downwards until they no longer change the sum.
    """
    log_top = (log_factorial(n) - log_factorial(k) - log_factorial(n - k)
               + k * math.log(p) + (n - k) * math.log1p(-p))
    reach = F.least(k, F.ceil(F.lit(10.0) * F.sqrt(n * p) + 20))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), reach.cast("long")),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct((a["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"),
                              (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"])
    return F.when(k < n * p, F.exp(log_top) * total).otherwise(F.lit(1.0))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                      confidence: float = CONFIDENCE) -> DataFrame:
    """Per language, the strictest certified cutoff of every signal: lang, cutoffs (map signal to value).

    All labelled good documents take part. The allowed share is split evenly
    over the signals, so it bounds what all of them reject together; the error
    probability is split over every cutoff tried in every language.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    share = max_false_rejection / len(CUTOFFS)
    tried = sum(map(len, CUTOFFS.values()))
    long_form = F.explode(F.array(*[
        F.struct(F.lit(name).alias("signal"), F.array(*map(F.lit, CUTOFFS[name])).alias("grid"), value.alias("value"))
        for name, value in signals().items()])).alias("s")
    exceeded = (measured.join(good, "doc_id").select("lang", long_form).select("lang", "s.*")
                .groupBy("lang", "signal", "grid", F.size(F.filter("grid", lambda c: F.col("value") > c)).alias("passed"))
                .agg(F.count("*").alias("docs")))
    bins = exceeded.groupBy("lang", "signal", "grid").agg(
        F.collect_list(F.struct("passed", "docs")).alias("bins"), F.sum("docs").alias("n"))
    strata = F.broadcast(exceeded.agg(F.count_distinct(F.coalesce("lang", F.lit(""))).alias("strata")))
    tests = (bins.join(strata)
             .select("lang", "signal", "n", "strata", "bins", F.posexplode("grid").alias("at", "cutoff"))
             .withColumn("rejected", F.aggregate("bins", F.lit(0).cast("long"), lambda a, b: a + F.when(
                 b["passed"] > F.col("at"), b["docs"]).otherwise(0))))
    sure = binomial_tail(F.col("rejected"), F.col("n"), share) <= (1 - confidence) / (tried * F.col("strata"))
    return (tests.where(sure).groupBy("lang", "signal").agg(F.min("cutoff").alias("cutoff"))
            .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("signal", "cutoff"))).alias("cutoffs")))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    base_failed: fewer than 20 words, or over 30% of the words in repeated
    windows. kept: not base_failed, and no signal above its certified cutoff.
    The cutoff table has a row per language; Spark broadcasts it by its size.
    """
    m = F.col("measured")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    above = F.lit(False)
    for name, value in signals().items():
        above = above | F.coalesce(value > F.try_element_at("cutoffs", F.lit(name)), F.lit(False))
    stratum = cutoffs.select(F.col("lang").alias("_stratum"), "cutoffs")
    return (measured.join(stratum, F.col("lang").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", failed)
            # One indivisible condition: pushed below the join in parts, it would measure each text again.
            .withColumn("kept", ~F.coalesce(failed | above, F.lit(True)))
            .drop("_stratum", "cutoffs"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document.

    Null texts count as empty; a null language is a stratum of its own;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    docs = table(spark, root, "documents").select("doc_id", "lang", "text")
    measured = staged(measure(docs).drop("text"), "measured")
    cutoffs = staged(certified_cutoffs(measured, table(spark, root, "labels")), "cutoffs")
    return judge(measured, cutoffs).select(
        "doc_id", *[F.col("measured")[c].alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and every certified cutoff, columns unchanged."""
    needed = ("doc_id", "lang", "text")
    measured = measure(carried(docs, *needed))
    narrow = staged(measured.select("doc_id", "lang", "measured"), "measured")
    cutoffs = staged(certified_cutoffs(narrow, table(spark, root, "labels")), "cutoffs")
    return restored(judge(measured, cutoffs).where("kept"), docs, *needed)
