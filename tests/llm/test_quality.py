"""Quality measures, scores and text probabilities against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from spendscope.llm import language_model, quality_classifier, quality_rules


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})


def test_measures_and_verdicts(table, odd):
    rng = random.Random(6)
    prose = [" ".join(rng.choice("of the and in river stone light walks under seven".split()) for _ in range(n)) for n in (5, 60, 200)]
    distinct = " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(80))
    texts = [*prose, distinct, distinct.upper(), " ".join(f"{w}$$$" for w in distinct.split()), "same line\n" * 40]
    rows = {r.row.doc_id: r for r in quality_rules.judged(table(texts)).collect()}
    for i, text in enumerate(texts):
        n = len(text.split())
        assert (rows[i].n_words, rows[i].n_repeat_words) == (n, repeated_words(text.split()))
        assert rows[i].base_failed == (n < 50 or 100 * rows[i].n_repeat_words > 50 * n)
    assert [rows[i].kept for i in (3, 4, 5, 6)] == [True, False, False, False]
    assert rows[6].n_dup_lines == 39
    kept = quality_rules.keep_good(table(texts))
    assert kept.columns == table(texts).columns and 3 in {r.doc_id for r in kept.collect()}
    assert quality_rules.judged(odd).count() == odd.count() and quality_rules.keep_good(odd.limit(0)).count() == 0


def test_symbols_and_characters_are_counted(table):
    rows = {r.row.doc_id: r for r in quality_rules.judged(table(["a#b *c\n$%", "é 漢字\x0b<|> &&", None])).collect()}
    assert [(rows[i].n_symbols, rows[i].word_chars) for i in range(3)] == [(4, 7), (5, 8), (0, 0)]


def test_long_texts_of_few_words_go_whatever_the_order_of_rules(table):
    rng = random.Random(12)
    few, many = ([f"{a}{b}en" for a in "bcdfghjklmnp" for b in letters] for letters in ("aeiou", "aeiouyäöüéèáàóòíìúùâêîôû"))
    texts = [" ".join(rng.choice(pool) for _ in range(n)) for n in (300, 3000, 40_000) for pool in (few, many)]
    expected = [n < 500 or pool == "many" for n in (300, 3000, 40_000) for pool in ("few", "many")]
    for rules in (None, "reversed"):
        rules = rules and quality_rules.default_rules()[::-1]
        verdicts = {r.row.doc_id: r.kept for r in quality_rules.judged(table(texts), rules).collect()}
        assert [verdicts[i] for i in range(6)] == expected


def test_neighbours_tell_held_out_texts_apart(spark, table, odd):
    rng = random.Random(7)

    def plain() -> str:
        return " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(60))

    texts = [plain() if i % 2 else " ".join(w + "&&&" for w in plain().split()) for i in range(80)]
    labelled = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts[:60])], "text string, label int")
    model = quality_classifier.fit(labelled)
    scores = {r.doc_id: r.score for r in quality_classifier.score(table(texts), model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(60, 80))
    assert quality_classifier.score(odd, model).where("score between 0 and 1").count() == odd.count()
    assert quality_classifier.score(odd, quality_classifier.fit(labelled.limit(0))).where("score = 0.5").count() == odd.count()


def test_probabilities_by_counting(table, odd, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 3)  # so that the join is needed
    texts = ["the cat and the dog", "the dog", "A cat", None, "the the the bird"]
    model, counts = language_model.train(table(texts[:4]))
    rows = {r.doc_id: r for r in language_model.score(table(texts), model, counts).collect()}
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    seen = Counter(x for t in tokens[:4] for x in t)
    total = sum(seen.values())
    for i, text in enumerate(tokens):
        expected = sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in text)
        assert math.isclose(rows[i].base_score, expected) and rows[i].score < 0
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(text), sum(seen[x] > 0 for x in text), total)
    model, counts = language_model.train(odd.limit(0))
    assert language_model.score(odd, model, counts).where("score <= 0").count() == odd.count()


@pytest.mark.parametrize("text", ["the same words in every text", None, "", "one"])
def test_equal_texts_have_scores(table, text):
    model, filters = language_model.train(table([text] * 20))
    rows = language_model.score(table([text] * 20), model, filters).collect()
    assert len(rows) == 20 and len({r.score for r in rows}) == 1 and rows[0].score <= 0
    assert rows[0].n_known == rows[0].n_tokens == len((text or "").split()) + 1


def test_slices_and_frequent_pairs_change_no_score(table, monkeypatch):
    rng = random.Random(10)
    names = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(names, [1 / (i + 1) for i in range(400)], k=rng.randint(0, 60))) for _ in range(300)]
    found = []
    for frequent, size in ((1 << 16, 1 << 20), (1 << 16, 500), (20, 3000)):
        monkeypatch.setattr(language_model, "FREQUENT", frequent)
        model, filters = language_model.train(table(texts), slice_bytes=size)
        rows = language_model.score(table(texts), model, filters, slice_bytes=size).collect()
        found.append({r.doc_id: r.score for r in rows})
    assert found[0] == pytest.approx(found[1], rel=1e-5)
    # A filter counts a pair too often now and then.
    close = [math.isclose(found[0][i], found[2][i], rel_tol=1e-5) for i in found[0]]
    assert sum(close) > 0.8 * len(close) and found[0] == pytest.approx(found[2], rel=0.1)


def test_pairs_of_rare_words_are_told_apart(table, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1000)  # so that there are several shards
    names = [f"w{i}" for i in range(3000)]
    texts = [" ".join(names[i : i + 10]) for i in range(0, 3000, 10)]
    swapped = [" ".join(names[i] for i in range(k, 3000, 300)) for k in range(300)]  # the same words after others
    model, filters = language_model.train(table(texts))
    assert model.shards == filters.count() == 4
    rows = {r.doc_id: r for r in language_model.score(table(texts + swapped), model, filters).collect()}
    every, single = 3300 + 3001 + 1, 100 * 2 / (3300 + 3001 + 1)
    end = 100 * 301 / every
    expected = math.log10((1 + single) / 400) + 9 * math.log10((1 + single) / 101) + math.log10((1 + end) / 101)
    assert sum(math.isclose(rows[i].score, expected, rel_tol=1e-5) for i in range(300)) == 300
    assert all(rows[i].score < rows[k].score - 5 for i in range(300, 600) for k in (0, 299))


def test_frequency_filter_keeps_orders_of_magnitude():
    import numpy as np

    keys, counts = np.arange(0, 3000, 3), 2 ** (np.arange(1000) % 12)
    found = language_model.FrequencyFilter(keys, counts)
    assert (found.counts(keys) >= counts).all() and (found.counts(keys) > 2 * counts).mean() < 0.05
    assert (found.counts(keys + 1) > 0).mean() < 0.05
