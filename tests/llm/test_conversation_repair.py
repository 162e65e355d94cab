"""Conversation repair against a search through all edits. The conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from spendscope.llm import conversation_repair
from spendscope.llm.conversation_repair import Chain, precedes


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """The least (cost, audit) with its text, over rows of (role, text, useless, truncated), with up to two insertions in a row."""
    found = {("", ""): (0, "")}  # by initials and repaired text: cost and audit

    def inserted(states):
        for _ in range(2):
            more = dict(states)
            for (initials, text), (cost, audit) in states.items():
                for role in ("user", "assistant"):
                    key = initials + role[0], f"{text}\n{role}:"
                    more[key] = min(more.get(key, (10**9, "")), (cost + 5, audit + "I"))
            states = more
        return states

    for role, text, useless, truncated in rows:
        now = {}
        for (initials, so_far), (cost, audit) in inserted(found).items():
            options = [(initials, so_far, 2, "D")]
            if not useless:
                options += [(initials + new[:1], f"{so_far}\n{new}:{text}", edit + 5 * truncated, letter) for new, edit, letter in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R"))]
            for start, after, more, letter in options:
                if re.fullmatch("s?(ua)*u?", start):
                    key = start, after
                    now[key] = min(now.get(key, (10**9, "")), (cost + more, audit + letter))
        # Nothing dearer than this can still be the cheapest.
        least = min(cost for cost, _ in now.values())
        found = {key: value for key, value in now.items() if value[0] <= least + 12}
    legal = [(cost, audit, text) for (initials, text), (cost, audit) in inserted(found).items() if re.fullmatch("(s?(ua)+)?", initials)]
    return min(legal)


def reference(rows: list[tuple]) -> tuple:
    """The report of one conversation from rows of (turn, role, text) in order."""
    rows = [(turn, *(" " if x is None else x for x in rest)) for turn, *rest in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    counts, seen, marked = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:], strict=False))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    cost, audit, text = cheapest(marked)
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256(text[1:].encode()).hexdigest()


def conversations(seed: int, count: int) -> dict[int | None, list[tuple]]:
    rng = random.Random(seed)
    made = {}
    for i in range(count):
        roles = ["user", "assistant", "system", "tool", "", None]
        texts = ["Yes.", "No!", "and so", "why? ", " \n", "", None, "é."]
        weights = [6, 6, 2, 1, 0.5, 0.5]
        made[i] = [
            (rng.choice([None, *range(8), *range(8)]), rng.choices(roles, weights)[0], rng.choice(texts) if rng.random() < 0.5 else f"Turn {k}.")
            for k in range(rng.randrange(1, 7))
        ]
    made[None] = made.pop(0)
    return made


@pytest.fixture()
def made(spark):
    def build(chats):
        rows = [(chat, *turn, "x") for chat, turns in chats.items() for turn in turns]
        return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, again string")

    return build


def test_reports_match_a_search_through_all_edits(made):
    chats = conversations(1, 300)
    found = {row.conv_id: tuple(row)[1:] for row in conversation_repair.audit(made(chats).coalesce(1)).collect()}
    assert found == {chat: reference(turns) for chat, turns in chats.items()}


def test_mended_turns_have_the_reported_hash(made):
    turns = made(conversations(9, 60))
    left = {}
    for row in sorted(conversation_repair.mend(turns).collect(), key=lambda r: (r.conv_id is None, r.conv_id, r.place)):
        left.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for row in conversation_repair.audit(turns).collect():
        assert hashlib.sha256("\n".join(left.get(row.conv_id, [])).encode()).hexdigest() == row.repaired_sha256


def test_settling_on_the_way_changes_nothing(monkeypatch):
    rng = random.Random(6)
    for _ in range(300):
        turns = [(rng.choice(["user", "assistant", "system", "x", ""]), "t", rng.random() < 0.1, rng.random() < 0.2) for _ in range(12)]
        results = []
        for settle in (1, 3, 1000):
            monkeypatch.setattr(conversation_repair, "SETTLE", settle)
            repair = conversation_repair.Repair()
            letters = "".join(edit.letter for turn in turns for edit in repair.add(*turn))
            cost, rest = repair.finish()
            results.append((cost, letters + "".join(edit.letter for edit in rest)))
        assert results == results[:1] * 3


def test_a_long_conversation_is_settled_on_the_way():
    rng = random.Random(7)
    repair, settled, most = conversation_repair.Repair(), 0, 0
    for i in range(20_000):
        role = "user" if i % 2 and rng.random() < 0.9 else "assistant"
        settled += len(repair.add(role, f"Turn {i}.", rng.random() < 0.05, False))
        most = max(most, *(chain.depth for _, chain in repair.best.values()))
    cost, rest = repair.finish()
    assert most < 3000 and settled + len(rest) >= 20_000 and cost > 0


def test_chains_compare_like_their_letters():
    rng = random.Random(4)
    chains = [(Chain(), "")]
    for _ in range(300):
        before, letters = rng.choice(chains[-20:])
        letter = rng.choice("DIK")
        chains.append((Chain(letter, None, before), letters + letter))
    # All chains share one beginning.
    assert all(precedes(a, b) == (x < y) for a, x in chains[::3] for b, y in chains[::3])


def test_equal_hashes_of_different_letters_do_no_harm(monkeypatch):
    monkeypatch.setattr(conversation_repair, "_PRIME", 3)
    test_chains_compare_like_their_letters()


def test_no_turns_give_no_rows(made):
    assert conversation_repair.audit(made({})).collect() == []
