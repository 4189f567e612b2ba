"""Finds faults in the structure of conversations and repairs them with the cheapest edits.

A sound conversation may open with a system turn, then user and assistant
alternate, and the assistant has the last word.  Turns are kept, deleted, given
the other role, or inserted without text.  A dynamic program over the turns finds
the cheapest edits; their initials are the audit, and of equally cheap audits the
first in ASCII order counts.

Audits are linked nodes that share their common ends.  The program runs from the
last turn to the first: two audits with the same beginning are ordered by what
follows, so only ends can be compared before the whole is known.  Every node
knows the nodes 1, 2, 4, ... letters further and hashes of the letters between,
so two audits are ordered by a search for their longest common beginning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_SPACES = " \t\n\v\f\r"
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003

# What was said last: nothing yet, a system, a user or an assistant turn; and which turn may follow.
_OPEN, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>")
_ARROW = pa.schema([
    ("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


class Audits:
    """Sequences of letters as linked nodes, with an order on them.  Node 0 is the empty sequence."""

    def __init__(self) -> None:
        self.letters = [""]
        self.further: list[list[int]] = [[]]
        self.hashes: list[list[int]] = [[]]
        self._halves: dict[tuple[int, int], tuple[int, int]] = {}
        self._powers = [_BASE]

    def _joined(self, level: int, left: int, right: int) -> int:
        """Hash of ``2 ** level`` letters with hash ``left`` followed by as many with ``right``.

        The halves behind each hash are kept, so letters that collide get another one.
        """
        while len(self._powers) <= level:
            self._powers.append(self._powers[-1] ** 2 % _MODULUS)
        value = (left * self._powers[level] + right) % _MODULUS
        while self._halves.setdefault((level, value), (left, right)) != (left, right):
            value = (value + 1) % _MODULUS
        return value

    def add(self, letter: str, rest: int) -> int:
        """The node of ``letter`` followed by the sequence ``rest``."""
        further, hashes, level = [rest], [ord(letter)], 0
        while level < len(self.further[further[level]]):
            middle = further[level]
            hashes.append(self._joined(level, hashes[level], self.hashes[middle][level]))
            further.append(self.further[middle][level])
            level += 1
        self.letters.append(letter)
        self.further.append(further)
        self.hashes.append(hashes)
        return len(self.letters) - 1

    def before(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b``; a beginning comes before the whole."""
        for level in reversed(range(min(len(self.further[a]), len(self.further[b])))):
            if level < min(len(self.further[a]), len(self.further[b])) and self.hashes[a][level] == self.hashes[b][level]:
                a, b = self.further[a][level], self.further[b][level]
        return self.letters[a] < self.letters[b]

    def spell(self, node: int) -> str:
        found = []
        while node:
            found.append(self.letters[node])
            node = self.further[node][0]
        return "".join(found)


def cheapest_audit(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; ``turns`` holds each one's role initial and fault.

    A fault is ``blank``, ``duplicate``, ``truncated`` or empty; the first two must be deleted.
    """
    audits = Audits()

    def better(a: tuple[int, str, int] | None, b: tuple[int, str, int]) -> tuple[int, str, int]:
        if a is None or b[:2] != a[:2]:
            return b if a is None or b[:2] < a[:2] else a
        return b if audits.before(b[2], a[2]) else a

    def with_inserts(found: list[tuple[int, str, int] | None]) -> list[tuple[int, int]]:
        """The best of each state, after a turn is inserted where that is better."""
        nodes = [f and (f[0], audits.add(f[1], f[2]) if f[1] else f[2]) for f in found]
        # An insert costs something, so of two states that lead to each other only the dearer one can gain.
        for state in sorted((_USER, _ASSISTANT), key=lambda s: found[s] is None or found[s][0]) + [_OPEN, _SYSTEM]:
            target = nodes[_NEXT[state]]
            if target is not None:
                inserted = (target[0] + INSERT, "I", target[1])
                if found[state] is None or better(found[state], inserted) is inserted:
                    nodes[state] = (inserted[0], audits.add("I", inserted[2]))
        return nodes

    best = with_inserts([(0, "", 0), None, None, (0, "", 0)])
    for initial, fault in reversed(turns):
        found = []
        for state in range(4):
            choice = (best[state][0] + DELETE, "D", best[state][1])
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                cost, node = best[_NEXT[state]]
                choice = better(choice, (cost + REROLE + extra, "R", node))
                if initial in _KEPT[state]:
                    cost, node = best[_KEPT[state][initial]]
                    choice = better(choice, (cost + extra, "K", node))
            found.append(choice)
        best = with_inserts(found)
    return best[_OPEN][0], audits.spell(best[_OPEN][1])


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The ``(role, text)`` turns that the edits of ``audit`` leave."""
    state, rest, repaired = _OPEN, iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = _KEPT[state][role[0]] if edit == "K" else _NEXT[state]
        repaired.append({"role": role if edit == "K" else _ROLES[state], "text": text})
    return repaired


def repair(conv_id: int | None, numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults, edits and repaired turns of one conversation, whose turns are in order."""
    seen, faults = set(), []
    for turn in turns:
        core = turn[1].strip(_SPACES)
        faults.append("blank" if not core else "duplicate" if turn in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add(turn)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_audit(list(zip(initials, faults)))
    known = {n for n in numbers if n is not None}
    return {
        "conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired": apply_audit(turns, audit)}


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[int | None], list[tuple[str, str]]]]:
    """Conversations from sorted rows, which may spread over batches."""
    current, numbers, turns = None, [], []
    for batch in batches:
        for conv_id, number, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")]):
            if turns and conv_id != current:
                yield current, numbers, turns
                numbers, turns = [], []
            current = conv_id
            numbers.append(number)
            turns.append((role, text))
    if turns:
        yield current, numbers, turns


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``(conv_id, turn, role, text)`` rows.

    ``gaps`` counts missing turn numbers.  A turn is ``blank``, a ``duplicate`` of
    an earlier one or ``truncated`` (no end mark), whichever holds first, and
    ``illegal`` counts neighbours whose roles do not follow each other.  ``cost``
    and ``audit`` tell the edits, ``repaired`` the turns they leave.

    Turns are taken by number, those without one first, then by role and text, so
    repeated rows are duplicates.  Null roles and texts count as empty; rows
    without ``conv_id`` form one conversation.  Other columns are ignored, and no
    rows give no conversations.  One conversation is one row of the result and is
    repaired in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conversation in _by_conversation(batches):
            done.append(repair(*conversation))
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, schema=_ARROW)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema=_ARROW)

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SCHEMA)


def digests(repaired: DataFrame) -> DataFrame:
    """``repair_conversations`` with a checksum in place of the repaired turns: ``role:text`` of each, parted by line breaks."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
