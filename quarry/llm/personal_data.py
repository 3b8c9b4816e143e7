"""Finding and masking personal data.

Mail addresses, IP addresses, card numbers and phone numbers are found by
their form. They then serve as seeds: the two words before a seed make a
lexical pattern ("call me at"), and a pattern whose followers are nearly all
known identifiers vouches for the rest of them. Scores pass back and forth
between patterns and identifiers for a few rounds (after Brin, "Extracting
patterns and relations from the World Wide Web", 1998, and Agichtein and
Gravano, "Snowball", 2000), and the accepted patterns find identifiers that
have none of the four forms, such as local phone numbers or account numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import carried, let, restored, staged, table

#: Base kinds in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL = "id"

# The lookbehinds let a match start only where a run of its characters starts, or where the match before it
# ended. That changes no match and keeps long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"

#: Words holding a digit or an at sign: whatever may be an identifier.
TOKEN = r"(?<![^\x20\x09-\x0D])[^0-9@\x20\x09-\x0D]*+[0-9@][^\x20\x09-\x0D]*+"
CONTEXT = r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$"
CONTEXT_REACH = 100
CHUNK = 256
MIN_DIGITS = 5

ROUNDS = 3
MIN_SCORE = 0.9
MIN_SEEDS = 5
SALTS = 16


def located(text: Column, pattern: str) -> Column:
    """Every match with its place, in code points: array of (start, end, value, before).

    ``before`` is the text since the previous match. Places follow from the
    lengths of the matches and of the pieces between them.
    """
    def step(a: Column, x: Column) -> Column:
        return let(a["at"] + F.length(x["gap"]), lambda start: F.struct(
            (start + F.length(x["value"])).alias("at"),
            F.concat(a["out"], F.array(F.struct(start.alias("start"), (start + F.length(x["value"])).alias("end"),
                                                x["value"].alias("value"), x["gap"].alias("before")))).alias("out")))

    def places(found: Column) -> Column:
        none = F.slice(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value"),
                                        F.lit("").alias("before"))), 1, 0)
        zipped = F.slice(F.zip_with(found, F.split(text, pattern), lambda value, gap: F.struct(
            value.alias("value"), gap.alias("gap"))), F.lit(1), F.size(found))
        # Adding to an array copies it, so matches are placed a few hundred at a time.
        return F.when(F.size(found) > 0, let(zipped, lambda z: F.aggregate(
            F.sequence(F.lit(1), F.size(z), F.lit(CHUNK)),
            F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("out")),
            lambda a, first: let(
                F.aggregate(F.slice(z, first, F.lit(CHUNK)), F.struct(a["at"].alias("at"), none.alias("out")), step),
                lambda part: F.struct(part["at"].alias("at"), F.concat(a["out"], F.array(part["out"])).alias("out"))),
            lambda a: F.flatten(a["out"]))))

    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), places), F.array())


def base_spans(text: Column) -> Column:
    """Spans of the four base kinds: array of (start, rank of the kind, kind, end, value), sorted."""
    def digits(x: Column) -> Column:
        return F.regexp_replace(x["value"], "[^0-9]", "")

    valid = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["value"].rlike(BYTE_PARTS),
        "card": lambda x: F.call_function("luhn_check", digits(x)),
        "phone": lambda x: F.length(digits(x)).between(10, 15),
    }
    def of_kind(rank: int, kind: str, pattern: str) -> Column:
        return F.transform(F.filter(located(text, pattern), valid[kind]),
                           lambda x: _span(x["start"], F.lit(rank), F.lit(kind), x["end"], x["value"]))

    patterns = zip(KINDS, (EMAIL, IP, CARD, PHONE))
    return F.sort_array(F.concat(*[of_kind(rank, kind, pattern) for rank, (kind, pattern) in enumerate(patterns)]))


def _span(start: Column, rank: Column, kind: Column, end: Column, value: Column) -> Column:
    return F.struct(start.alias("start"), rank.alias("rank"), kind.alias("kind"), end.alias("end"), value.alias("value"))


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` (base spans) and ``tokens``: words with a digit or at sign and the two words before."""
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = F.transform(located(text, TOKEN), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
        F.lower(F.regexp_extract(F.right(x["before"], F.lit(CONTEXT_REACH)), CONTEXT, 1)).alias("context")))
    return docs.withColumn("base", base_spans(text)).withColumn("tokens", tokens)


def learn_patterns(candidates: DataFrame, rounds: int = ROUNDS, min_score: float = MIN_SCORE,
                   min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Accepted patterns: context and score.

    A pattern's score is the mean score of the distinct words it precedes; a
    seed scores 1, any other word the best score among its patterns in the
    round before, where that is high enough to trust, else 0.
    """
    def link(t: Column) -> Column:
        # A seed counts as one identifier, however many words it has.
        seed = F.get(F.filter("base", lambda b: (b["start"] <= t["start"]) & (t["start"] < b["end"])), F.lit(0))["value"]
        return let(seed, lambda v: F.struct(t["context"].alias("context"), F.coalesce(v, t["value"]).alias("value"),
                                            v.isNotNull().alias("seed")))

    links = staged(
        candidates.select(F.inline(F.transform(F.filter("tokens", lambda t: t["context"] != ""), link)))
        .groupBy("context", "value").agg(F.max("seed").alias("seed")), "pattern-links")

    def patterns(scored: DataFrame) -> DataFrame:
        return scored.groupBy("context").agg(F.avg("score").alias("score"), F.count_if("seed").alias("seeds"))

    scored = links.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds - 1):
        trusted = patterns(scored).where((F.col("score") >= min_score / 2) & (F.col("seeds") >= min_seeds))
        vouched = (links.where(~F.col("seed")).join(trusted.select("context", F.col("score").alias("_by")), "context")
                   .groupBy("value").agg(F.max("_by").alias("_by")))
        scored = links.join(vouched, "value", "left").select(
            "context", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("_by", F.lit(0.0))).alias("score"))
    return (patterns(scored).where((F.col("score") >= min_score) & (F.col("seeds") >= min_seeds))
            .select("context", "score"))


def find_spans(docs: DataFrame, **learning: float) -> DataFrame:
    """``docs`` with ``base`` and ``spans``, sorted arrays of (start, rank, kind, end, value).

    ``spans`` holds the base spans and those that learned patterns add: words
    with an at sign or at least five digits, outside every base span. Null and
    empty texts have none. Texts are searched whole.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Equal texts have equal spans, so a text's two hashes stand for it.
    ticket = F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))
    candidates = staged(with_candidates(docs.select("text")).where(F.size("tokens") > 0)
                        .select(ticket.alias("ticket"), "base", "tokens"), "candidates")
    patterns = staged(learn_patterns(candidates, **learning).select("context"), "patterns")
    unknown = F.filter("tokens", lambda t: (
        (t["context"] != "") & ((F.length(F.regexp_replace(t["value"], "[^0-9]", "")) >= MIN_DIGITS) | t["value"].contains("@"))
        & ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))))
    # The patterns' real size decides how they are joined; a context that precedes very many words is dealt over
    # SALTS tasks when they are too many to broadcast.
    words = candidates.select("ticket", F.explode(unknown).alias("t")).select(
        "ticket", "t.*", F.pmod(F.xxhash64("ticket", "t.start"), F.lit(SALTS)).cast("int").alias("salt")).distinct()
    salted = patterns.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    span = _span(F.col("start"), F.lit(len(KINDS)), F.lit(CONTEXTUAL), F.col("end"), F.col("value"))
    added = staged(words.join(salted, ["context", "salt"]).groupBy("ticket").agg(F.collect_list(span).alias("_added")), "added-spans")
    found = docs.withColumn("base", base_spans(text)).withColumn("ticket", ticket).join(added, "ticket", "left")
    return (found.withColumn("spans", F.sort_array(F.concat("base", F.coalesce("_added", F.array()))))
            .drop("ticket", "_added"))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per base kind, a digest of the base spans, and all spans."""
    found = find_spans(table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; what overlaps an earlier span adds no second mark."""
    walked = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(
                a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]),
                F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("out")))
    return F.when(F.size(spans) > 0, let(walked, lambda a: F.concat(
        a["out"], F.substring(text, a["at"] + 1, F.length(text))))).otherwise(text)


def mask_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by marks such as [EMAIL]; other columns unchanged."""
    found = find_spans(carried(docs, "text"))
    return restored(found.withColumn("text", masked(F.col("text"), F.col("spans"))), docs, "text")
