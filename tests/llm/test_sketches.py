"""Near copies by sketches against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import sketches

SCHEMA = "doc_id long, text string, registers string, key int"


def runs(text: str | None) -> set:
    words = (text or "").encode().lower().decode().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple]) -> list[tuple]:
    sets, label = [runs(r[1]) for r in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    heads = {x: min((r[0] for r, y in zip(rows, label) if x == y and r[0] is not None), default=None) for x in label}
    heads = [heads[x] if sets[k] else rows[k][0] for k, x in enumerate(label)]
    return sorted(((r[0], len(s), h, r[0] == h) for r, s, h in zip(rows, sets, heads)), key=repr)


def made_up_rows(seed: int, groups: int, copies: int) -> list[tuple]:
    """Made-up texts, each with copies in which some words differ; also short, empty, null and repeated ones."""
    dice, rows = random.Random(seed), []
    for g in range(groups):
        words = [f"w{dice.randrange(5000)}" for _ in range(dice.choice([3, 7, 12, 40, 200, 700]))]
        for _ in range(copies):
            changed = [f"x{dice.randrange(9)}" if dice.random() < dice.choice([0, 0.004, 0.015, 0.03]) else w for w in words]
            rows.append((dice.randrange(1 << 40), " ".join(changed), "own", g))
    rows += [(5, None, "", 1), (6, "", "", 1), (7, " \n", "", 1), (None, "Only ONE word", "", 1), (None, "only one WORD", "", 1),
             (8, "Ä b c", "", 1), (9, "ä b c", "", 1), rows[0], rows[0], (10, "a b " * 4000, "", 1), (11, "A b\n" * 9000, "", 1)]
    return rows


@pytest.mark.parametrize("block", [sketches.BLOCK_TEXTS, 4])
def test_groups_match_brute_force(spark, monkeypatch, block):
    """Small blocks send the same texts through the comparison across blocks."""
    monkeypatch.setattr(sketches, "BLOCK_TEXTS", block)
    rows = made_up_rows(block, 25, 9)
    got = sketches.copy_groups(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows)


def test_empty_table(spark):
    assert sketches.copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_are_unbiased():
    dice = np.random.default_rng(1)
    for size, similarity in ((40, 0.9), (300, 0.85), (5000, 0.5), (5000, 0.0)):
        errors = []
        for _ in range(60):
            common = round(2 * size * similarity / (1 + similarity))
            pool = dice.integers(0, 1 << 64, 2 * size, dtype=np.uint64)
            pair = [np.unique(pool[:size]), np.unique(np.r_[pool[:common], pool[size:2 * size - common]])]
            registers, likely = sketches.sketch(pair), sketches.cells(np.array([size, size]))
            errors.append(sketches.estimate(registers, likely, 0, np.array([1]))[0] - similarity)
        assert abs(np.mean(errors)) < 0.025
