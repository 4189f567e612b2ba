"""Conversation repair against a search through all edits.  All chat turns are made up for the tests."""

from __future__ import annotations

import random
import re

from leaguelens.llm import conversation_repair as R


def all_repairs(turns, kept=""):
    """Every way to edit ``turns``, as (cost, audit), with up to two inserts at each place."""
    for inserts in ("", "u", "a", "ua", "au"):
        said, cost, audit = kept + inserts, 3 * len(inserts), "I" * len(inserts)
        if not re.fullmatch("s?(ua)*u?", said):
            continue
        if not turns:
            if re.fullmatch("(s?(ua)+)?", said):
                yield cost, audit
            continue
        initial, fault = turns[0]
        edits = [("D", "", 4)]
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault else 0
            edits += [("K", initial, extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        for letter, role, price in edits:
            if letter == "D" or role and re.fullmatch("s?(ua)*u?", said + role):
                for rest, end in all_repairs(turns[1:], said + role):
                    yield cost + price + rest, audit + letter + end


def test_audit_is_the_least_of_all_cheapest():
    random.seed(5)
    for size in (0, 1, 2, 3, 4):
        for _ in range(150 if size < 4 else 60):
            turns = [(random.choice("ssuuaax"), random.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(size)]
            assert R.cheapest_audit(turns) == min(all_repairs(turns)), turns


def test_sequences_order_like_text_even_when_hashes_collide(monkeypatch):
    monkeypatch.setattr(R, "_MODULUS", 503)
    random.seed(6)
    audits, texts = R.Audits(), [""]
    for _ in range(400):
        rest, letter = random.choice([0, random.randrange(len(texts)), len(texts) - 1]), random.choice("DDDK")
        assert audits.add(letter, rest) == len(texts)
        texts.append(letter + texts[rest])
    for _ in range(4000):
        a, b = random.randrange(len(texts)), random.randrange(len(texts))
        assert audits.before(a, b) == (texts[a] < texts[b])
        assert audits.spell(a) == texts[a]


def test_repairs_rows_in_any_order(spark):
    rows = [
        (1, 2, "assistant", "Take the rook."), (1, 1, "user", "Which piece?"), (1, 0, "system", "Be brief."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 5, "assistant", "Hello"), (2, None, "user", " \t"),
        (3, 0, None, None), (3, None, None, "Is it mate?"), (None, 1, "user", "Alone."),
    ]
    rows = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: r for r in R.repair_conversations(rows).collect()}
    assert tuple(found[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK") and [t.role for t in found[1].repaired] == ["system", "user", "assistant"]
    assert tuple(found[2])[1:8] == (4, 1, 1, 1, 2, 11, "DKDK")
    assert [tuple(t) for t in found[2].repaired] == [("user", "Hi."), ("assistant", "Hello")]
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 1, 8, "DD") and found[3].repaired == []
    assert tuple(found[None])[6:8] == (3, "KI") and len(found) == 4
    assert R.digests(R.repair_conversations(rows.filter("false"))).count() == 0


def test_long_conversations_are_repaired_in_little_time():
    turns = [("ua"[i % 2], "" if i % 7 else "truncated") for i in range(6000)]
    assert R.cheapest_audit(turns) == (sum(3 for _, f in turns if f), "K" * 6000)
