"""Source divergence against whole-number arithmetic over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, counts int"


def lower(text: str) -> str:
    return text.encode().lower().decode()


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def share(count: dict) -> dict:
            whole = sum(count.get(t, 0) for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count.get(t, 0) + 2) // whole for t in kept}

        def apart(a: int, b: int) -> int:
            return (a - b) ** 2 // (a + b)

        p = {s: share(counts[lang, s]) for s in names}
        q = share(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pair = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in names if o != s]
            term = [(apart(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [divergence.HELD_COUNTS, 40])
def test_values_match_whole_numbers(spark, monkeypatch, held):
    """Few held counts make tasks spill after every batch and compare a few terms at a time."""
    monkeypatch.setattr(divergence, "HELD_COUNTS", held)
    monkeypatch.setattr(divergence, "PIECE", 50)
    dice = random.Random(held)
    words = [f"{a}{b}" for a in ("river", "Mill", "É", "漢字", "stone", "grey") for b in ("", "s", "Ing", "é", "x")]
    rows = [(k, " ".join(dice.choices(words, k=dice.choice([0, 3, 40]))) + "-a1b2", dice.choice(["en", "de", None]),
             dice.choice(["web", "books", "Web", None, ""]), "own", 1) for k in range(300)]
    rows += [(None, None, "en", "silent", "own", 1), (1, "", "fr", "web", "own", 1), (2, "one text", "fr", "books", "own", 1), rows[0], rows[0]]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 10)


def test_shares_are_exact_for_large_counts():
    count, total, terms = 7_000_000_000_000_001, 9_000_000_000_000_000, 3
    assert divergence.shares(np.array([count]), np.array([total]), terms)[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
