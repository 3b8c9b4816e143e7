"""Corpus operators on small made-up texts: brute-force comparison and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import mixing, personal_data, quality, repeats, sharding, similar, tokens

WORDS = "the old river runs past seven quiet mills and under a low stone bridge before it meets the grey sea".split()


def passage(n: int, seed: int) -> str:
    """n made-up words; equal seeds give equal words."""
    return " ".join(f"{WORDS[(seed * 7 + k * k) % len(WORDS)]}{(seed * 31 + k) % 97}" for k in range(n))


#: Null ids and texts, repeated rows, ties, a very long text and one long word.
ODD = [(1, None, "a", "en"), (2, "", "a", None), (3, " \n\t ", None, "en"), (4, "one two", "a", "en"), (4, "one two", "a", "en"),
       (None, passage(80, 1), "b", "en"), (None, None, None, None), (5, passage(80, 1), "b", "de"), (6, passage(80, 1), "b", "de"),
       (7, passage(30_000, 2), "c", "en"), (8, "x" * 20_000, "c", "en"), (9, "é 漢字 🙂 " * 9, "c", "fr")]


@pytest.fixture(scope="module")
def odd(spark):
    schema = "doc_id long, text string, source string, lang string"
    # Columns of the caller's own must survive, whatever their names.
    return spark.createDataFrame(ODD, schema).withColumns({"size": F.lit("s"), "key": F.lit(1), "shard": F.lit(2), "kept": F.lit(3)})


def test_repeated_words_match_brute_force(spark):
    texts = ["a b c d e f g h " * 3, "a " * 30, passage(100, 1), passage(20, 1) + "\n" + passage(20, 1), "a b", ""]
    df = quality.measure(spark.createDataFrame([(t,) for t in texts], "text string"))
    for text, m in df.select("text", "measured").collect():
        w = text.split()
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (m.n_words, m.n_repeat_words) == (len(w), len(covered))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.3), (3, 40, 0.2), (20, 1000, 0.04), (150, 5000, 0.04), (5, 10, 0.3)]
    for k, n, p in cases:
        got = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        want = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)) if k < n * p else 1.0
        assert got == pytest.approx(want, rel=1e-9)


def test_cutoffs_need_enough_labels_and_reject_junk(spark):
    docs = [(k, "en", passage(40, k)) for k in range(2500)] + [(k, "en", "$$$ ".join(passage(40, k).split())) for k in range(3000, 3010)]
    measured = quality.measure(spark.createDataFrame(docs, "doc_id long, lang string, text string"))
    for labelled, kept_junk in ((2500, 0), (50, 10)):
        labels = spark.createDataFrame([(k, 1) for k in range(labelled)], "doc_id long, quality int")
        verdicts = quality.judge(measured, quality.certified_cutoffs(measured, labels, max_false_rejection=0.05))
        assert verdicts.where("kept and doc_id >= 3000").count() == kept_junk
        assert verdicts.where("kept and doc_id < 3000").count() == 2500


def test_targets_fill_sources_by_weight(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, None: 500}
    rows = mixing.source_targets(spark.createDataFrame([*sizes.items()], "source string, source_size long")).collect()
    weights, total, open_ = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(sizes.values()), set(sizes)
    want: dict = {}
    while open_:
        left = (total - sum(want.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] > 2 * sizes[s]}
        want |= {s: 2.0 * sizes[s] for s in full} if full else {s: left * weights[s] for s in open_}
        open_ = open_ - full if full else set()
    assert {r.source: r.target for r in rows} == pytest.approx(want)


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(k, f"s{min(k % 5, 3)}", passage(20 + k % 50, k)) for k in range(1500)], "doc_id long, source string, text string")
    mixed = mixing.mix(docs)
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"),
                                         F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 35 and r.most <= 2
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs.repartition(7)).collect())


def test_personal_data_by_form(spark):
    # Made-up addresses and numbers; the card numbers are the usual test numbers.
    text = ("mail a_b@x.example.org, b@c or 🙂 10.0.0.255 10.0.0.256 card 4111 1111 1111 1111 and 4111 1111 1111 1112, "
            "call +1 (555) 010-9999. a@b.c_d@e.f " + "z" * 50_000)
    found = personal_data.find_spans(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.end]) for s in found[0].base] == [
        ("email", "a_b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
        ("email", "a@b.c"), ("email", "_d@e.f")]
    assert found[1].base == [] and found[1].spans == []


def test_patterns_find_unseen_identifiers(spark):
    # Made-up phone numbers and dates.
    rows = [(k, f"please call me at +1 (555) 010-{1000 + k} today") for k in range(40)]
    rows += [(100, "please call me at 5550199 today"), (101, "we met in may 20240101 or so")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_spans(docs).collect()}
    assert spans[100] == ["id"] and spans[101] == [] and spans[0] == ["phone"]
    masked = {r.doc_id: r.text for r in personal_data.mask_documents(spark, docs, "").collect()}
    assert masked[0] == "please call me at [PHONE] today" and masked[100] == "please call me at [ID] today"


def test_rare_patterns_count_among_many_identifiers(spark):
    # Made-up phone numbers: a phrase before six of them, beside 14,000 others.
    rows = [(k, f"dial my desk +1 (555) 020-{1000 + k} now") for k in range(6)] + [(10, "dial my desk 5550199 now")]
    many = F.concat(F.lit("please call me at +1 (555) "), (F.col("id") + 1_000_000).cast("string"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(spark.range(100, 14_100).select("id", many))
    found = personal_data.find_spans(docs).where("doc_id <= 10").collect()
    assert {r.doc_id: [s.kind for s in r.spans] for r in found} == {**{k: ["phone"] for k in range(6)}, 10: ["id"]}


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_TEXTS", 8)  # large groups are compared block by block
    rows = [(k, passage(60, k)) for k in range(30)]
    rows += [(100 + k, passage(60, 3) + f" tail{k}") for k in range(25)] + [(200 + k, passage(60, 4)) for k in range(20)]
    rows += [(300, "one two"), (301, "one  two"), (302, None), (303, "")]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for k, t in rows}
    links = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    assert {k: n for k, (_, n) in got.items()} == {k: len(v) for k, v in links.items()}
    assert all(c == min({k, *links[k], *(x for b in links[k] for x in links[b])}) for k, (c, _) in got.items())


def test_slot_map_is_kept_and_edited(spark, tmp_path):
    def totals(count):
        docs = spark.range(count).selectExpr("id AS doc_id", "repeat('x', cast(id % 50 AS int)) AS text")
        return sharding.in_slots(docs, 256).groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))

    path = str(tmp_path / "maps")
    first = sharding.next_slot_map(totals(3000), path, 8)
    old = {r.virtual_slot: r.shard for r in first.collect()}
    second = sharding.next_slot_map(totals(3300), path, 8)
    new = {r.virtual_slot: r.shard for r in second.collect()}
    assert {r.version for r in first.collect()} == {1} and {r.version for r in second.collect()} == {2}
    assert sum(old[slot] != new[slot] for slot in old) < 80  # a new map would move about 7 of 8 slots
    assert set(new.values()) == set(range(8))


def test_shards_have_no_gaps(spark, sf001, tmp_path):
    # The second run finds the map of the first, and has nothing to move.
    path = str(tmp_path / "maps")
    runs = [sharding.shard_documents(spark, sf001, path).collect() for _ in range(2)]
    assert [{r.map_version for r in run} for run in runs] == [{1}, {2}]
    placed = [{(r.doc_id, r.shard) for r in run} for run in runs]
    assert len(placed[0] - placed[1]) < 0.2 * len(placed[0])
    for run in runs:
        slots = {}
        for r in run:
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_slot_map_is_even_and_moves_little(spark):
    docs = spark.createDataFrame([(k, passage(5 + k % 40, k)) for k in range(3000)], "doc_id long, text string")

    def totals(df):
        return sharding.in_slots(df, 256).groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))

    first = sharding.assign_slots(totals(docs), 8).cache()
    loads = [r.b for r in first.groupBy("shard").agg(F.sum("bytes").alias("b")).collect()]
    assert len(loads) == 8 and max(loads) < 1.02 * min(loads)
    second = sharding.assign_slots(totals(docs), 9, first).cache()
    assert {r.version for r in second.collect()} == {2} and second.select("shard").distinct().count() == 9
    moved = second.alias("n").join(first.alias("o"), "virtual_slot").where("n.shard != o.shard")
    assert moved.where("n.shard < 8").count() <= 8 and moved.count() < 60


def test_tokens_match_the_public_library(spark):
    import tiktoken

    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [t for _, t, _, _ in ODD] + ["I'll  say \n\n it's 12345 <|endoftext|>", "aaaaaaa" * 99]
    df = tokens.tokenized(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    for r in df.collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_repeats_match_brute_force(spark):
    shared = passage(70, 5)
    rows = [(1, passage(40, 6) + " " + shared), (2, shared + " " + passage(49, 6)), (3, passage(9, 7) + "\n" + shared + "\n" + shared), (4, shared[1:]),
            (5, "no " * 300), (6, "no " * 200 + "yes"), (7, None), (None, shared), (None, shared), (8, passage(49, 5))]
    earliest: dict = {}
    for k, text in rows:
        w = (text or "").split()
        for i in range(len(w) - 49):
            earliest.setdefault(tuple(w[i:i + 50]), set()).add(k)
    want = []
    for k, text in rows:
        w = (text or "").split()
        gone = {j for i in range(len(w) - 49) for j in range(i, i + 50)
                if any(e is not None and (k is None or e < k) for e in earliest[tuple(w[i:i + 50])])}
        want.append((k, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter(want)


@pytest.mark.parametrize("rows", [[(1, passage(20, 1))], [(1, passage(20, 1)), (2, passage(300_000, 2))], [(1, "one two")]])
def test_short_texts_apart_from_others_lose_nothing(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_words, r.text) for r in repeats.remove_repeats(docs).where("doc_id = 1").collect()}
    assert got == {1: (len(rows[0][1].split()), rows[0][1])}


def keep_good(spark, docs, folder):
    """The quality stage with a made-up table of labels."""
    labels = spark.createDataFrame([(k, 1) for k in range(9)], "doc_id long, quality int")
    labels.write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    return quality.keep_good(spark, docs, folder)


STAGES = {
    "good": keep_good, "mix": mixing.take_mix, "mask": personal_data.mask_documents, "near": similar.drop_near_copies,
    "tokens": tokens.tokenize_corpus, "repeats": lambda s, d, r: repeats.remove_repeats(d), "slots": lambda s, d, r: sharding.in_slots(d)}


@pytest.mark.parametrize("name", STAGES)
def test_odd_rows_and_empty_tables(spark, odd, name, tmp_path):
    out = STAGES[name](spark, odd, str(tmp_path))
    if name in ("good", "mix", "mask", "near"):
        assert out.columns == odd.columns
    kept = out.count()
    assert kept == len(ODD) if name not in ("good", "mix", "near") else kept > 0
    assert STAGES[name](spark, odd.limit(0), str(tmp_path)).count() == 0


def test_one_document_of_each_group_stays(spark, odd):
    left = similar.drop_near_copies(spark, odd, "").collect()
    assert sum(bool(r.text) and re.sub(r"\s", "", r.text) == re.sub(r"\s", "", passage(80, 1)) for r in left) == 1


def test_one_of_repeated_rows_stays(spark):
    """Rows delivered several times, and equal texts without an id."""
    rows = [(1, passage(60, 1))] * 3 + [(2, passage(60, 1))] * 2 + [(None, passage(60, 2))] * 4 + [(3, passage(60, 3)), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    marked = similar.similar_documents(docs).where("is_kept").collect()
    assert Counter(r.doc_id for r in marked) == Counter([1, None, 3, 4, 5])
    assert Counter(map(tuple, similar.drop_near_copies(spark, docs, "").collect())) == Counter({*rows} - {(2, passage(60, 1))})


def test_tokenized_corpus_holds_the_token_ids(spark):
    rank_of = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))
    docs = spark.createDataFrame([(1, "the river"), (2, None)], "doc_id long, text string")
    ids = {r.doc_id: bytes(r.ids) for r in tokens.tokenize_corpus(spark, docs, "").collect()}
    assert ids == {1: b"".join(rank_of[w].to_bytes(4, "little") for w in (b"the", b" river")), 2: b""}
