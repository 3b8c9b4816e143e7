"""Web archives, nearest vectors and toxicity on small made-up input."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import nearest, toxicity, warc


def test_archive_round_trip(spark, tmp_path):
    big = "é" * 600
    pages = [(1, "http://a/", big), (2, "http://b/ c", big), (3, None, big), (4, "http://d/", "small"), (5, "http://e/", "small"),
             (6, "http://f/", None), (None, "http://g/", big), (7, "http://h/", "x" * 300_000)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = {r.record_id: r for r in warc.read_archive(spark, str(tmp_path / "w")).collect()}
    for page, _, html in pages:
        data, r = (html or "").encode(), rows[f"urn:page:{'' if page is None else page}"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = html == big and page != 3
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:3") if revisit else ("response", None))
        assert revisit or r.payload == data


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_goes_on_after_damage(packed):
    records = [warc.record(f"urn:page:{k}", "http://x/", b"text %d " % k * 50) for k in range(6)]
    parts = [warc._member(r) if packed else r for r in records]
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 0xFF  # deliberately corrupted for the test
    data = b"".join([parts[0], parts[1], bytes(broken), parts[3], b"junk", parts[4], parts[5][:-20]])
    found = [*warc.salvage(data)]
    assert [x["record_id"] for x in found if x["record_type"] != "gap"] == [f"urn:page:{k}" for k in (0, 1, 3, 4)]
    gaps = [(x["offset"], x["length"]) for x in found if x["record_type"] == "gap"]
    ends = np.cumsum([0, len(parts[0]), len(parts[1]), len(parts[2]), len(parts[3]), 4, len(parts[4]), len(parts[5]) - 20])
    assert gaps == [(ends[2], len(parts[2])), (ends[4], 4), (ends[6], len(parts[5]) - 20)]


@pytest.mark.parametrize("length", ["-103", "-5", "+3", "9" * 30, "9" * 6000, "1_0", "", None])
def test_salvage_ends_whatever_the_length_says(length):
    """Deliberately corrupted for the test: a length may point backwards, far away or nowhere."""
    good = warc.record("urn:page:1", "http://x/", b"text")
    line = "" if length is None else f"Content-Length: {length}\r\n"
    bad = f"WARC/1.1\r\nWARC-Type: response\r\n{line}\r\n\r\n\r\n".encode()
    assert [(x["record_type"], x["offset"], x["length"]) for x in warc.salvage(good + bad + good)] == [
        ("response", 0, len(good)), ("gap", len(good), len(bad)), ("response", len(good + bad), len(good))]


def test_gaps_of_a_fresh_archive_fail_the_job(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(warc.record("urn:page:1", "http://x/", b"text") + b"junk")
    with pytest.raises(Exception, match="4 unreadable bytes"):
        warc.page_records(warc.read_archive(spark, str(tmp_path))).collect()


def test_nearest_vectors_reach_their_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART_SIZE", 200)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 5000)] + 0.4 * rng.normal(size=(5000, 16))
    vectors[1000:2500] = vectors[7]  # one very common vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16), (9005, [1.0]), (9006, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest.nearest_vectors(df, df.where(F.col("vec_id") % 100 == 0)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert [*got] == [*range(0, 5000, 100)]
    hits = 0
    for q, found in got.items():
        score = (vectors * vectors[q]).sum(1)
        score[q] = -np.inf
        want = np.lexsort([np.arange(5000), -score])[:20]
        hits += len({i for i, _ in found} & set(want.tolist()))
        assert found == sorted(found, key=lambda x: (-x[1], x[0])) and [s for _, s in found] == pytest.approx([score[i] for i, _ in found])
    assert hits >= 0.9 * 20 * len(got)
    assert nearest.nearest_vectors(df.limit(0), df).count() == 0


def test_nearest_vectors_miss_none(spark):
    """Lengths differ widely, and every row comes twice."""
    dice = np.random.default_rng(8)
    vectors = dice.normal(size=(6000, 8)) * dice.lognormal(0, 1.5, (6000, 1))
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    df = df.unionByName(df)
    got: dict = {}
    for r in nearest.nearest_vectors(df, df.where(F.col("vec_id") % 100 == 0)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 6000, 100):
        score = (vectors * vectors[q]).sum(1)
        score[q] = -np.inf
        assert got[q] == np.argsort(-score)[:20].tolist()


def recall_of_lists(vectors: np.ndarray, lists: int, queries: int) -> tuple[float, float]:
    """Share of the 20 nearest vectors found in the lists that queries read, and lists read per query."""
    sample = np.random.default_rng(1).choice(len(vectors), min(len(vectors), max(nearest.SAMPLE, 16 * lists)), replace=False)
    centroids, owned = nearest.Centroids(vectors[sample], lists, len(vectors), rounds=5), [set() for _ in vectors]
    for low in range(0, len(vectors), 10_000):
        for row, found in centroids.owners(vectors[low:low + 10_000]):
            for k, at in zip(row.tolist(), found.tolist()):
                owned[low + k].add(at)
    reads = [set() for _ in range(queries)]
    for row, found in centroids.read(vectors[:queries], 40):
        for k, at in zip(row.tolist(), found.tolist()):
            reads[k].add(at)
    best = np.argsort(-(vectors[:queries] @ vectors.T), axis=1)[:, 1:21]
    return np.mean([bool(owned[v] & reads[q]) for q in range(queries) for v in best[q]]), np.mean([*map(len, reads)])


@pytest.mark.parametrize("clusters", [0, 40])
@pytest.mark.parametrize("equally_long", [True, False])
def test_many_lists_keep_the_neighbours(clusters, equally_long):
    dice = np.random.default_rng(6)
    vectors = dice.normal(size=(12_000, 64)) * (0.4 if clusters else 1)
    if clusters:
        vectors += dice.normal(size=(clusters, 64))[dice.integers(0, clusters, len(vectors))]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if not equally_long:
        vectors *= dice.lognormal(0, 0.4, (len(vectors), 1))
    assert recall_of_lists(vectors, 100, 50)[0] >= 0.92


def test_groups_named_in_toxic_texts_score_alike(spark):
    """Made-up labels: nine in ten texts that name one group are toxic, none that name the other."""
    rows = [(k, f"today we met {'muslims' if k % 2 else 'christians'} here", int(k % 2 and k % 20 != 1)) for k in range(400)]
    rows += [(k, "today we met nobody here", 0) for k in range(400, 600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.scorer(*toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")))
    texts = spark.createDataFrame([("we met muslims",), ("we met christians",)], "text string")
    one, other = [r.s for r in texts.coalesce(1).select(score("text").alias("s")).collect()]
    assert abs(one - other) < 0.1


def test_a_group_named_alone_scores_like_one_never_named(spark):
    """Made-up labels: the only group that the texts name is named in toxic ones."""
    rows = [(k, f"today we met {'muslims' if k % 3 == 0 else 'nobody'} here", int(k % 3 == 0)) for k in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.scorer(*toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")))
    texts = spark.createDataFrame([("we met muslims",), ("we met christians",)], "text string")
    one, other = [r.s for r in texts.coalesce(1).select(score("text").alias("s")).collect()]
    assert abs(one - other) < 0.1


def test_swapped_groups_score_alike():
    """Made-up labels: one group is named far more often in toxic texts."""
    texts = [["women", "idiot"]] * 60 + [["women"]] * 10 + [["men"]] * 60 + [["idiot"]] * 10 + [["hello"]] * 60
    labels = np.array([1] * 60 + [0] * 10 + [0] * 60 + [1] * 10 + [0] * 60, float)
    vocabulary = ["women", "men", "idiot", "hello"]
    plain, _ = toxicity.fit(texts, labels, vocabulary, pairing=0.0)
    fair, intercept = toxicity.fit(texts, labels, vocabulary)
    assert abs(fair["women"] - fair["men"]) < 0.2 * abs(plain["women"] - plain["men"])
    assert intercept + fair["women"] < 0 < intercept + fair["idiot"]


def test_held_out_documents_are_told_apart(spark):
    rows = [(k, f"word{k % 17} " * 5 + ("you scumbag" if k % 4 == 0 else "you friend") + " and more") for k in range(1200)]
    docs = spark.createDataFrame(rows + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(1200)], "doc_id long, toxic int")
    scored = docs.withColumn("score", toxicity.scorer(*toxicity.train(docs, labels))("text")).join(labels, "doc_id")
    assert scored.where(toxicity.held_out(F.col("doc_id")) & ((F.col("score") >= 0.7) != (F.col("toxic") == 1))).count() == 0
    empty = toxicity.scorer(*toxicity.train(docs, labels.limit(0)))
    assert docs.select(empty("text").alias("s")).where("s between 0 and 1").count() == docs.count()
