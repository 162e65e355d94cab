"""The cheapest edits that give conversations a legal order of roles.

Roles must be at most one system message and then pairs of user and assistant. A
dynamic program goes through a conversation turn by turn and keeps the best chain of
edits for each role that could have come last. Chains share their beginnings as linked
nodes; of two equally cheap chains, the alphabetically smaller one wins, and where they
part is found by jumping back over ancestors with equal hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DELETE, INSERT, TRUNCATED, REROLE = 2, 5, 5, 1
#: Initials that may come next, by the last one so far.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_WHITE = " \t\n\x0b\x0c\r"
_BASE, _PRIME = 1_000_003, (1 << 61) - 1
#: Turns after which edits that all chains share are handed out and forgotten.
SETTLE = 1000


class Chain:
    """A chain of edits by its last one. ``ups`` holds its ancestors 1, 2, 4 and so on edits back."""

    __slots__ = ("depth", "hash", "letter", "turn", "ups")

    def __init__(self, letter: str = "", turn: tuple[str, str] | None = None, before: Chain | None = None):
        self.letter, self.turn, self.ups = letter, turn, []
        self.depth, self.hash = 0, 0
        if before is not None:
            self.depth, self.hash = before.depth + 1, (before.hash * _BASE + ord(letter)) % _PRIME
            while before is not None:
                self.ups.append(before)
                k = len(self.ups) - 1
                before = before.ups[k] if k < len(before.ups) else None

    def first(self, depth: int) -> Chain:
        """The first ``depth`` edits."""
        found = self
        while found.depth > depth:
            found = found.ups[(found.depth - depth).bit_length() - 1]
        return found

    def since(self, start: Chain) -> list[Chain]:
        """The edits after ``start`` in order."""
        found, at = [], self
        while at is not start:
            found.append(at)
            at = at.ups[0]
        return found[::-1]


def _equal(a: Chain, b: Chain) -> bool:
    """Whether two chains of one length have the same letters; they are compared down to where they are shared."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.ups[0], b.ups[0]
    return True


def precedes(a: Chain, b: Chain) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` in the alphabet."""
    depth = min(a.depth, b.depth)
    x, y = a.first(depth), b.first(depth)
    if x.hash == y.hash and _equal(x, y):
        return a.depth < b.depth
    for k in reversed(range(len(x.ups))):
        if k < len(x.ups) and x.ups[k].hash != y.ups[k].hash:
            x, y = x.ups[k], y.ups[k]
    if depth and x.hash != y.hash and _equal(x.ups[0], y.ups[0]):
        return x.letter < y.letter
    # Different letters had the same hash.
    root = a.first(0)
    return [e.letter for e in a.since(root)] < [e.letter for e in b.since(b.first(0))]


class Repair:
    """The best chains of one conversation so far, by the last initial that they leave."""

    def __init__(self):
        self.root = Chain()
        self.best: dict[str, tuple[int, Chain]] = {"": (0, self.root)}
        self.turns = 0

    @staticmethod
    def _offer(best: dict, last: str, cost: int, letter: str, turn: tuple[str, str] | None, before: Chain) -> None:
        known = best.get(last)
        if known is None or cost <= known[0]:
            chain = Chain(letter, turn, before)
            if known is None or cost < known[0] or precedes(chain, known[1]):
                best[last] = cost, chain

    def _insert(self) -> None:
        for new in "ua":
            for last, (cost, chain) in list(self.best.items()):
                if new in _NEXT[last]:
                    self._offer(self.best, new, cost + INSERT, "I", (_ROLES[new], ""), chain)

    def add(self, role: str, text: str, useless: bool, truncated: bool) -> list[Chain]:
        """Goes on by a turn, which must go if ``useless``; returns edits that are settled from here on."""
        self._insert()
        now: dict[str, tuple[int, Chain]] = {}
        extra = TRUNCATED if truncated else 0
        for last, (cost, chain) in self.best.items():
            self._offer(now, last, cost + DELETE, "D", None, chain)
            if useless:
                continue
            initial = role[:1]
            if not initial or initial in _NEXT[last]:
                self._offer(now, initial or last, cost + extra, "K", (role, text), chain)
            for new, name in _ROLES.items():
                if new in _NEXT[last]:
                    self._offer(now, new, cost + extra + REROLE, "R", (name, text), chain)
        # What these chains can still become, one that ends with an assistant can more cheaply.
        if "a" in now:
            for last, lead in (("", DELETE), ("s", 0)):
                if last in now and now[last][0] > now["a"][0] + lead:
                    del now[last]
        self.best = now
        self.turns += 1
        return self._settled() if self.turns % SETTLE == 0 else []

    def _settled(self) -> list[Chain]:
        """The beginning that all chains share; they are built anew without it."""
        chains = [chain for _, chain in self.best.values()]
        depth = min(chain.depth for chain in chains)
        shared = {chain.first(depth) for chain in chains}
        while len(shared) > 1:
            shared = {chain.ups[0] for chain in shared}
        start = shared.pop()
        settled = start.since(self.root)
        self.root = Chain()
        copies = {start: self.root}
        for chain in chains:
            for edit in chain.since(start):
                if edit not in copies:
                    copies[edit] = Chain(edit.letter, edit.turn, copies[edit.ups[0]])
        self.best = {last: (cost, copies[chain]) for last, (cost, chain) in self.best.items()}
        return settled

    def finish(self) -> tuple[int, list[Chain]]:
        """The least cost of the whole conversation, and the edits that are left."""
        self._insert()
        cost, chain = self.best.get("a") or self.best[""]
        if "" in self.best and "a" in self.best:
            other, none = self.best[""]
            if other < cost or (other == cost and precedes(none, chain)):
                cost, chain = other, none
        return cost, chain.since(self.root)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):  # only some texts at a time become Python objects
            yield from zip(*(batch.slice(start, 1000)[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "again")), strict=True)


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations turn by turn; ``again`` marks a role and text that came before."""
    filled = [F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    return rows.withColumn("again", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", "turn", "role", "text", "again")


def _faults(text: str, again: bool) -> str | None:
    shown = text.rstrip(_WHITE)
    return "blank" if not shown else "duplicate" if again else "truncated" if shown[-1] not in ".!?" else None


class _Report:
    """Counts of one conversation, and its repair."""

    def __init__(self, conversation: int | None):
        self.conversation, self.repair = conversation, Repair()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.role = 0, None
        self.first = self.last = None
        self.different = 0
        self.letters, self.hash, self.separator = [], hashlib.sha256(), b""

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if (fault := _faults(text, again)) is not None:
            self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
        self.role = role[:1]
        if turn is not None:
            self.different += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        self._take(self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"))

    def _take(self, edits: list[Chain]) -> None:
        self.letters.append("".join(edit.letter for edit in edits))
        for edit in edits:
            if edit.turn is not None:
                self.hash.update(self.separator + ":".join(edit.turn).encode())
                self.separator = b"\n"

    def row(self) -> tuple:
        cost, edits = self.repair.finish()
        self._take(edits)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        return self.conversation, gaps, *self.faults.values(), self.illegal, cost, "".join(self.letters), self.hash.hexdigest()


_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_REPAIRED = "conv_id long, place long, role string, text string, edit string"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if kind == "long" else pa.string()) for x, kind in zip(columns, kinds, strict=True)], names)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, rows = None, []
    for conversation, *turn in _turns(batches):
        if report is None or conversation != report.conversation:
            if report is not None:
                rows.append(report.row())
            report = _Report(conversation)
            if len(rows) >= 1000:
                yield _batch(rows, _AUDIT)
                rows = []
        report.add(*turn)
    yield _batch(rows + ([report.row()] if report is not None else []), _AUDIT)


def audit(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text. Turns are taken by ``turn``, null ones
    first and equal ones by role and text. The first fault of each counts: blank (only
    white space), duplicate (role and text came before) or truncated (no ``.``, ``!``
    or ``?`` at the end). Blank and duplicate turns are deleted. Edits are Keep (free),
    Rerole to user or assistant (1), Delete (2) and Insert an empty user or assistant
    turn (5); a truncated turn that stays costs 5. Of equally cheap edits the
    alphabetically first count.

    Returns conv_id, gaps (turn numbers missing between the first and last), blank,
    duplicate, truncated, illegal (neighbours whose roles may not follow each other),
    cost, audit (initials of the edits) and repaired_sha256 (of the ``role:text`` lines
    that are left). A null role or text counts as a space; rows without ``conv_id`` are
    one conversation. Other columns are ignored; an empty table gives no rows. A
    conversation is read by one task, turn by turn, and held in memory only as far back as
    its cheapest repairs still differ.
    """
    return _in_order(turns).mapInArrow(_audited, _AUDIT)


def _mended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, repair, place, rows = None, None, 0, []

    def taken(edits: list[Chain]) -> None:
        nonlocal place
        for edit in edits:
            if edit.turn is not None:
                rows.append((current, place, *edit.turn, edit.letter))
                place += 1

    for conversation, _, role, text, again in _turns(batches):
        if repair is None or conversation != current:
            if repair is not None:
                taken(repair.finish()[1])
            current, repair, place = conversation, Repair(), 0
        if len(rows) >= 1000:
            yield _batch(rows, _REPAIRED)
            rows = []
        fault = _faults(text, again)
        taken(repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    if repair is not None:
        taken(repair.finish()[1])
    yield _batch(rows, _REPAIRED)


def mend(turns: DataFrame) -> DataFrame:
    """The conversations after the edits that :func:`audit` reports.

    Returns conv_id, place (from 0), role, text and edit (K, R or I) for every turn
    that is left.
    """
    return _in_order(turns).mapInArrow(_mended, _REPAIRED)
