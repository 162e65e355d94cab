"""The filter audit against a plain walk through every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from spendscope.llm import filter_audit


def expected(docs: list[tuple], labels: list[tuple]) -> Counter:
    """Counts by (part, order, step, name) from rows (doc_id, text, source) and (doc_id, quality, toxic)."""
    found, removed = Counter(), Counter()
    for doc, text, source in docs:
        text, part = text or "", source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in docs),
        }
        good, toxic = (doc is not None and any(x[0] == doc and x[k] == 1 for x in labels) for k in (1, 2))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                here = fails[letter] and not gone
                counts = {"removed": here, "redundant": fails[letter] and gone, "unique_fails": fails[letter] and sum(fails.values()) == 1}
                counts |= {"good_lost": here and good, "toxic_lost": here and toxic}
                gone = gone or here
                for name, n in (counts | {"kept": not gone}).items():
                    found[part, order, step, name] += n
                removed[part, letter] += here
    for part, order, step, _ in list(found):
        found[part, order, step, "shapley"] = removed[part, order[step - 1]]
    return found


def test_every_count_of_every_order(spark):
    rng = random.Random(5)
    docs = []
    for i in range(60):
        size, variety = rng.choice([3, 49, 50, 80]), rng.choice([5, 500])
        text = rng.choice([" ", "\n", "\x0b"]).join(rng.choice(["w", "W", "é"]) + str(rng.randrange(variety)) for _ in range(size))
        docs.append((i, text + rng.choice(["", "", " $", " A&B"]), rng.choice(["web", "books", None, ""])))
    docs += [(60 + i, docs[i][1], docs[i + 1][2]) for i in range(0, 40, 2)]
    # Rows that share an id or have none, and texts that are null or empty.
    docs += [(3, docs[3][1], "web"), (3, "other", "web"), (None, docs[4][1], "web"), (None, docs[4][1], "web"), (99, None, "web"), (98, "", None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)] + [(4, 1, 1), (None, 1, 1)]
    rows = filter_audit.interactions(
        spark.createDataFrame(docs, "doc_id long, text string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    ).collect()
    found = {(r.part, r.filter_order, r.step, name): r[name] for r in rows for name in [*filter_audit.COUNTS, "shapley"]}
    assert len(rows) == 600 * len({source or "" for _, _, source in docs})
    assert found == dict(expected(docs, labels))


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(docs, labels).collect() == []
