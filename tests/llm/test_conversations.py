"""The cheapest repair of small conversations, compared with trying every edit. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from quotaline.llm import conversations


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        ended = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not ended else "duplicate" if (role, text) in seen else "truncated" if ended[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append(fault)
    return out


def cheapest(rows):
    """Cost, audit and repaired turns of the best of all edits, with up to two inserts before each turn and at the end."""
    faults = faults_of(rows)
    inserts = [""] + [a + b for a in ("u", "a") for b in ("", "u", "a")]
    best = None
    for edits in product(product(inserts, ("K", "D", "Ru", "Ra")), repeat=len(rows)):
        cost, audit, roles, turns = 0, "", "", []
        for (new, edit), (role, text), fault in zip(edits, rows, faults, strict=True):
            turns += [({"u": "user", "a": "assistant"}[r], "") for r in new]
            cost += 2 * len(new) + {"K": 0, "D": 3}.get(edit, 2)
            roles += new
            audit += "I" * len(new) + edit[0]
            if edit == "D":
                continue
            cost += 1000 * (fault in ("blank", "duplicate")) + (fault == "truncated")
            name = role if edit == "K" else {"u": "user", "a": "assistant"}[edit[1]]
            turns.append((name, text))
            roles += (name or "?")[:1] or "?"
        for end in inserts:
            if re.fullmatch("(s?(ua)+)?", roles + end):
                found = (cost + 2 * len(end), audit + "I" * len(end), turns + [({"u": "user", "a": "assistant"}[r], "") for r in end])
                best = min(best or found, found, key=lambda x: x[:2])
    return best


@pytest.fixture(scope="module")
def talks():
    draws = random.Random(8)
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]
    texts = ["Yes.", "No!", "Why?\n", "and then", "x. ", " \t", "", None, "Go on. "]
    rows = []
    for talk in range(30):
        for turn in range(draws.randint(1, 3)):
            rows.append((talk, draws.choice([turn, turn, turn, turn + 3, None]), draws.choice(roles), draws.choice(texts)))
    sound = [(1000, 0, "system", "Be kind."), (1000, 1, "user", "Hi."), (1000, 2, "assistant", "Hi!")]
    return rows + sound + [(1001, None, "user", "Alone."), (None, 1, "user", "Whose?"), (None, 4, "assistant", "Nobody's.")]


@pytest.mark.parametrize("block", [2, 4096])
def test_repairs_equal_the_best_of_all_edits(spark, talks, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    # An extra column with the name of one that is added stays out of the way.
    table = spark.createDataFrame([(*r, "?") for r in talks], "conv_id long, turn int, role string, text string, cost string").repartition(3)
    found = conversations.repaired(table)
    got = {r.conv_id: r for r in found.conversations.collect()}
    sums = {r.conv_id: r.sha256 for r in conversations.checksums(found.turns).collect()}
    turns = defaultdict(list)
    for r in found.turns.orderBy("place", "step").collect():
        turns[r.conv_id].append((r.role, r.text))
    by_talk = defaultdict(list)
    for talk, *row in talks:
        by_talk[talk].append(row)
    assert set(got) == set(by_talk)
    low = lambda value: (value is not None, value)
    for talk, rows in by_talk.items():
        rows.sort(key=lambda r: tuple(map(low, r)))
        numbers = {n for n, _, _ in rows if n is not None}
        lines = [(role, text) for _, role, text in rows]
        faults = faults_of(lines)
        pairs = [(a[0] or "")[:1] + (b[0] or "")[:1] for a, b in zip(lines, lines[1:])]
        cost, audit, repaired = cheapest(lines)
        r = got[talk]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert (r.cost, r.audit, turns[talk]) == (cost, audit, repaired), lines
        if repaired:
            text = "\n".join(f"{role or ''}:{text or ''}" for role, text in repaired)
            assert sums[talk] == hashlib.sha256(text.encode()).hexdigest()


def test_a_long_conversation_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 64)
    draws = random.Random(3)
    rows = [(7, i, draws.choice(["user", "assistant"]), f"Turn {i}" + draws.choice([".", ""])) for i in range(1000)]
    r = conversations.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).conversations.first()
    # In one piece, without blocks.
    whole = conversations.parsed([(role[0], fault) for (_, _, role, _), fault in zip(rows, faults_of([r[2:] for r in rows]), strict=True)])
    ends = [(cost + len(conversations.ENDINGS[top]), "".join(edits) + conversations.ENDINGS[top]) for top, cost, edits in whole]
    cost, edits = min(ends)
    assert (r.cost, r.audit) == (cost, re.sub("[^DIKR]", "", edits))


def test_no_turns(spark):
    found = conversations.repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.count() == found.turns.count() == conversations.checksums(found.turns).count() == 0
