"""Duplicate operators against plain definitions over small tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from spendscope.llm import candidates, exact, near_duplicates, repeated_lines, substrings
from spendscope.llm.components import components


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def test_exact_groups_with_blocks_of_any_length(table):
    rng = random.Random(1)
    texts = [" ".join(words(rng, n)) for n in (1, 3, 9, 40, 41)]
    texts = [*texts, *(t.upper() for t in texts), texts[4][:-1] + "!", None, ""]
    rows = {r.doc_id: r for r in exact.deduplicate(table(texts), block_bytes=16).collect()}
    for i, text in enumerate(texts):
        same = [k for k, other in enumerate(texts) if (other or "").lower() == (text or "").lower()]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))


def test_near_duplicates_match_all_pairs(table):
    rng = random.Random(2)
    texts = []
    for size in (12, 40, 90):
        base = words(rng, size)
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for k in rng.sample(range(size), changes):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "single", "Single"]
    sets = [frozenset(zip(w, w[1:], strict=False)) or frozenset([tuple(w)] if w else []) for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[k])
    found = near_duplicates.find(table(texts), words=2, block_rows=3).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_a_chain_of_candidates_is_compared_in_small_units(spark):
    # Each document shares a key with the next one only; the last ones all share theirs.
    chain = [(k, i) for i in range(2000) for k in (i, i + 1)]
    postings = spark.createDataFrame([*chain, *((-k, 3000 + i) for i in range(50) for k in (1, 2, 3))], "key long, id long")
    units = candidates._units(postings).groupBy("unit").agg(F.collect_set("id").alias("ids")).collect()
    assert max(len(u.ids) for u in units if max(u.ids) < 3000) < 20
    together = {(i, i + 1) for u in units for i in u.ids if i + 1 in u.ids}
    assert together >= {(i, i + 1) for i in range(1999)}
    assert [len(u.ids) for u in units if max(u.ids) >= 3000] == [50]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (40, 40)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_repeated_passage_goes_and_text_around_it_stays(table):
    rng = random.Random(3)
    passage, own = " ".join(words(rng, 80)), [" ".join(words(rng, 60)) for _ in range(3)]
    texts = [f"{own[0]} {passage}", f"é {own[1]} {passage} tail", own[2]]
    spans = substrings.repeated_spans(table(texts)).collect()
    assert [(s.doc_id, s.first_doc_id) for s in spans] == [(1, 0)] and spans[0].length > 400
    rest = {r.doc_id: r.text for r in substrings.remove_repeats(table(texts)).collect()}
    assert rest[0] == texts[0] and rest[2] == texts[2]
    assert rest[1].startswith(f"é {own[1]}") and rest[1].endswith("tail") and len(rest[1]) < len(texts[1]) - 400


def test_passages_stand_whole_at_their_source(table):
    rng = random.Random(11)
    pool = [" ".join(words(rng, 20)) for _ in range(40)]
    own = [" ".join(words(rng, rng.randint(5, 90))) for _ in range(200)]
    shared = [" ".join(words(rng, n)) for n in (36, 40, 60, 150)]  # of 250 bytes and more
    # Stitched from pieces that stand apart in earlier texts, and with passages that are repeated.
    texts = [*pool, *(" ".join(rng.sample(pool, 3)) for _ in range(40)), *(f"{x} {rng.choice(shared)} {rng.choice(own)}" for x in own)]
    repeated, found = 0, {}
    for s in substrings.repeated_spans(table(texts)).collect():
        passage = texts[s.doc_id].encode()[s.start : s.start + s.length]
        assert s.first_doc_id <= s.doc_id and passage in texts[s.first_doc_id].encode()
        found.setdefault(s.doc_id, []).append(passage.decode())
    for passage in shared:
        later = [i for i, text in enumerate(texts) if passage in text][1:]
        repeated += len(later)
        assert all(any(part in passage or passage[60:-60] in part for part in found.get(i, [])) for i in later)
    assert repeated > 150


def test_repeated_lines_go_from_later_documents(table):
    texts = ["a\nb\nc\nd\nown", "x\na\nb\nc\nd\ny", "a\nz", "p\nq\nr\np\nq\nr"]
    rest = {r.doc_id: r.text for r in repeated_lines.remove_repeats(table(texts)).collect()}
    assert rest == {0: texts[0], 1: "x\ny", 2: texts[2], 3: "p\nq\nr"}


def test_every_pair_of_lines_and_every_long_line_is_found(table):
    rng = random.Random(5)
    pool, long = words(rng, 40), " ".join(words(rng, 10))
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 30))) for _ in range(60)]
    texts += [long, f"new\n{long}\nother", long, "漢字" * 50, f"last\n{'漢字' * 50}", " ".join(words(rng, 9)), None]
    texts.append(texts[-2])  # a short line alone stays
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines, gone = (text or "").split("\n"), set()
        for k in range(len(lines)):
            alone = len(lines[k].split()) >= 10 or len(lines[k]) >= 100
            for run in [lines[k : k + 2]] * (k + 1 < len(lines)) + [lines[k : k + 1]] * alone:
                gone |= set(range(k, k + len(run))) if tuple(run) in seen else set()
                seen.add(tuple(run))
        expected[i] = text and "\n".join(line for k, line in enumerate(lines) if k not in gone)
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeats(table(texts)).collect()} == expected
    for r in repeated_lines.repeated_runs(table(texts)).collect():
        ours, theirs = texts[r.doc_id].split("\n"), texts[r.source_doc_id].split("\n")
        assert ours[r.first_line : r.first_line + r.n_lines] == theirs[r.source_line : r.source_line + r.n_lines]


def test_a_run_goes_whole_if_its_beginning_occurs_still_earlier(table):
    names = [words(random.Random(i), 4) for i in range(30)]
    texts = [f"{a}\n{b}\nfirst{a}" for a, b, *_ in names]
    texts += ["\n".join([*x, f"second{x[0]}"]) for x in names]
    texts += ["\n".join([f"new{x[0]}", *x[:3], f"third{x[0]}"]) for x in names]
    rest = {r.doc_id: r.text for r in repeated_lines.remove_repeats(table(texts)).collect()}
    assert [rest[60 + i] for i in range(30)] == [f"new{x[0]}\nthird{x[0]}" for x in names]


def test_odd_and_empty_tables(odd):
    for docs, count in ((odd, odd.count()), (odd.limit(0), 0)):
        assert exact.deduplicate(docs).count() == count
        assert near_duplicates.find(docs).count() == count
        for operator in (substrings.remove_repeats, repeated_lines.remove_repeats):
            result = operator(docs)
            assert result.columns == docs.columns and result.count() == count
        assert near_duplicates.keep_one(docs).count() <= count
