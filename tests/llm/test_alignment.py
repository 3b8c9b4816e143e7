"""Token alignment of whole texts against a loop over all token pairs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import alignment


@pytest.fixture(scope="module")
def models() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_FILE)) as a, open(os.path.join(folder, alignment.PIECE_FILE), "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def aligner(models):
    return alignment.Aligner(*models)


@pytest.fixture(scope="module")
def first(models):
    tokenizer = Tokenizer.from_str(models[0])
    tokenizer.encode_special_tokens = True
    return tokenizer


def whole(aligner, first, text: str | None) -> tuple:
    """Groups and links of a text that is encoded in one go."""
    if not text:
        return [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, aligner.second.encode(text)
    of_a, of_b = [aligner.first_bytes[k] for k in a], [aligner.second_bytes[k] for k in b]
    if not b"".join(of_a) == (" " + text).encode() == b"".join(of_b):
        return [], []
    ends_a, ends_b = [*accumulate(map(len, of_a))], [*accumulate(map(len, of_b))]
    links = [(i, j) for i, (x, p) in enumerate(zip(ends_a, of_a)) for j, (y, q) in enumerate(zip(ends_b, of_b))
             if max(x - len(p), y - len(q)) < min(x, y)]
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        m, n = ends_a.index(cut) + 1, ends_b.index(cut) + 1
        groups.append((a[i:m], b[j:n]))
        i, j = m, n
    return groups, [(a[i], b[j]) for i, j in links]


#: Made-up texts with several scripts, all kinds of white space, special tokens as text, and characters a tokenizer changes.
TEXTS = [None, "", " ", "\n", "plain words, twice plain words", "  two  spaces\n\n and\tlines \r\n end ", "naïve café 漢字 🙂🙂 İstanbul",
         "<s> a</s> <|endoftext|> <0x41> <unk>", "a b 　c  d \t\t e", "x" * 300, "tab\t bar  \t baz \x0b\x0c \x1c  q", "a▁b",
         "it's 12345 (don't) --- ====", "plain words, twice plain words", "nul \x00 byte", "\n  indented\n\tcode()  {\n}\n", "é ﬁ ½"]


def test_alignment_matches_pairs_of_whole_texts(spark, aligner, first, models):
    rows = [(k, t, "own", 1) for k, t in enumerate(TEXTS)] + [(0, "plain", "own", 1), (None, "plain", "own", 1)]
    got = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, link string, row int"),
                                     *models)
    direct = [whole(aligner, first, r[1]) for r in rows]
    count = Counter(x for _, links in direct for x in links)
    highest = {b: max(n for (_, c), n in count.items() if c == b) for _, b in count}
    want = []
    for (doc_id, *_), (groups, links) in zip(rows, direct):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links),
                     hashlib.sha256(text.encode()).hexdigest() if groups else "", sum(len(a) * len(b) for a, b in groups)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_products_of_sparse_rows_match_dense_ones():
    dice = np.random.default_rng(3)
    for _ in range(50):
        left, right = dice.random((6, 9)) < 0.3, dice.random((9, 5)) < 0.3
        a, b = (alignment.incidence(np.nonzero(m)[1], m.sum(1)) for m in (left, right))
        assert [x.tolist() for x in alignment.row_products(a, b)] == [x.tolist() for x in np.nonzero(left.astype(int) @ right)]


def test_shared_groups_link_all_tokens_of_a_group():
    first, second = np.array([2, 2, 3, 1]), np.array([1, 3, 4])
    rows, columns = alignment.row_products(*alignment.shared_groups(first, second))
    assert list(zip(rows.tolist(), columns.tolist())) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (3, 2)]


def test_no_piece_spans_a_cut(aligner):
    """Texts may be cut before a space or line feed only while no vocabulary entry reaches across."""
    assert not [p for p in aligner.second_bytes[259:] if b"\n" in p or b" " in p.lstrip(b" ")]


def test_empty_table(spark, models):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(empty, *models).count() == 0
