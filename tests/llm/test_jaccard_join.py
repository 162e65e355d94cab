"""The n-gram join against all pairs of small tables."""

from __future__ import annotations

import random

import pytest

from spendscope.llm import jaccard_join


def expected(texts: list[str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and component of each text, numbered in order."""
    split = [(t or "").lower().split() for t in texts]
    sets = [frozenset(tuple(w[i : i + words]) for i in range(len(w) - words + 1)) or frozenset([tuple(w)] if w else []) for w in split]
    group = list(range(len(texts)))
    linked = [(i, k) for i, a in enumerate(sets) for k, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    while True:
        before = list(group)
        for i, k in linked:
            group[i] = group[k] = min(group[i], group[k])
        if before == group:
            return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def near_copies(rng: random.Random, sizes: list[int], copies: int) -> list[str]:
    """Texts of each size with copies that lack, add or change a few words at either end or inside."""
    texts = []
    for size in sizes:
        base = [f"W{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                place = rng.choice([0, len(copy), rng.randrange(len(copy) + 1)])
                copy[place : place + rng.randrange(2)] = [f"x{rng.randrange(9)}"] * rng.randrange(2)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("boundary", [None, 0, 15, 99])
def test_groups_match_all_pairs_for_every_boundary(table, boundary):
    rng = random.Random(8)
    texts = [*near_copies(rng, [3, 9, 11, 12, 14, 18, 21, 22, 25, 30, 31, 60, 200], 9), None, "", "one", "One", "one two"]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join(table(texts), boundary=boundary).collect()}
    assert found == expected(texts, 3, 90)


def test_other_words_and_similarity(table):
    texts = near_copies(random.Random(9), [6, 10, 17, 40, 90], 8)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join(table(texts), words=1, percent=75).collect()}
    assert found == expected(texts, 1, 75)


def test_odd_rows(odd):
    rows = jaccard_join.join(odd).collect()
    assert len(rows) == odd.count()
    assert all((r.component_id is None) == (r.doc_id is None) for r in rows)


def test_no_documents_give_no_rows(table):
    assert jaccard_join.join(table([])).collect() == []
