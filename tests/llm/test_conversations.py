"""Conversation repair against a plain search over all cheap edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from reeltally.llm import conversation_repair
from reeltally.llm.queries import conversation_audit

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def _cheapest(rows):
    """Cost, letters and lines of the best repair, from all ways to reach each last role."""
    ways = {"": (0, "", ())}

    def widen(ways):
        for _ in range(2):
            for last, (cost, letters, lines) in list(ways.items()):
                role = NEXT[last]
                way = (cost + 3, letters + "I", (*lines, f"{ROLES[role]}:"))
                ways[role] = min(ways.get(role, way), way)
        return ways

    seen = set()
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        must_go, extra = not body or (role, text) in seen, 0 if body[-1:] in tuple(".!?") else 3
        seen.add((role, text))
        after = {}
        for last, (cost, letters, lines) in widen(ways).items():
            steps = [(last, (cost + 4, letters + "D", lines))]
            if not must_go:
                needed = NEXT[last]
                steps.append((needed, (cost + 3 + extra, letters + "R", (*lines, f"{ROLES[needed]}:{text}"))))
                if role[:1] and (role[0] == needed or (role[0] == "s" and not last)):
                    steps.append((role[0], (cost + extra, letters + "K", (*lines, f"{role}:{text}"))))
            for state, way in steps:
                after[state] = min(after.get(state, way), way)
        ways = after
    ways = widen(ways)
    return min(ways[last] for last in ("", "a") if last in ways)


def _conversations():
    chance = random.Random(11)
    texts = ["", " \n", None, "Yes.", "No", "Why?", "So be it! \t", "a. b", "x" * 5000 + "."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    rows = []
    for conversation in range(150):
        length = 190 if conversation == 5 else chance.randrange(1, 12)
        for turn in range(length):
            sound = chance.random() < 0.7
            role = ("user", "assistant")[turn % 2] if sound else chance.choice(roles)
            text = f"Said {turn}." if sound else chance.choice(texts)
            number = None if chance.random() < 0.03 else turn + (turn > 4) * 3
            rows.append((conversation, number, role, text, "x", 1))
            if chance.random() < 0.05:
                rows.append(rows[-1])
    return rows


def _table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, cost int").repartition(7)


def test_repair(spark):
    rows = _conversations()
    table = _table(spark, rows)
    ids = spark.createDataFrame([(i,) for i in range(151)], "conv_id long")
    found = {r.conv_id: r for r in conversation_audit(table, ids).collect()}
    order = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conversation, group in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        group = [(r[1], r[2] or "", r[3] or "") for r in group]
        cost, letters, lines = _cheapest([r[1:] for r in group])
        row, numbers = found[conversation], {r[0] for r in group} - {None}
        assert (row.cost, row.audit) == (cost, letters), conversation
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(group, group[1:]))
        blank = sum(not r[2].strip() for r in group)
        again = len([r for r in group if r[2].strip()]) - len({r[1:] for r in group if r[2].strip()})
        assert (row.blank, row.duplicate) == (blank, again)
    empty = found[150]
    assert (empty.cost, empty.audit, empty.gaps, empty.repaired_sha256) == (0, "", 0, hashlib.sha256(b"").hexdigest())


def test_short_segments_give_the_same_repair(spark):
    table = _table(spark, _conversations())
    whole, cut = (conversation_repair.repair(table, size)[0].orderBy("conv_id").collect() for size in (64, 2))
    assert whole == cut


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversation_audit(table, table).count() == 0
