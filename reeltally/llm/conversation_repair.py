"""Repair of broken conversations with the fewest edits, found by iterative-deepening A*.

A sound conversation is an optional system turn and then pairs of a user and
an assistant turn. Turns may be kept, given another role (cost 3), deleted (4)
or inserted with empty text (3). Blank and repeated turns must go, and a turn
that breaks off costs 3 if it stays.

The search goes depth first through the edits in the order of their letters
(Delete, Insert, Keep, Rerole), under a cost limit that rises to the next
possible cost after each failure. Places that failed with as much left to
spend are not entered again. The first complete repair is therefore a cheapest
one, and the first of those by its letters.

Long conversations are searched in segments, each for every state that it can
begin and end in, and the cheapest chain of segments is picked afterwards. So
no task needs a whole conversation, and the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reeltally.llm.storage import written

TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
ROUTES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("cost", pa.int64()), ("letters", pa.string())]))
TURNS_SQL = "array<struct<role: string, text: string>>"
ROUTES_SQL = "array<struct<start: long, end: long, cost: long, letters: string>>"
COUNTS = ("blank", "duplicate", "truncated", "illegal")

WHITE_SPACE = " \t\n\x0b\x0c\r"
SEGMENT_TURNS = 64
SEGMENT_CHARS = 4_000_000

# What a conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
COMPLETE = (NOTHING, ASSISTANT)
FOLLOWING = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEEDED = {NOTHING: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
# What it costs to complete a conversation that ends in a state, and the letters.
ENDINGS = {NOTHING: (0, ""), SYSTEM: (6, "II"), USER: (3, "I"), ASSISTANT: (0, "")}
LEGAL_PAIRS = ("su", "ua", "au")

DELETE, INSERT, REROLE, BROKEN_OFF = 4, 3, 3, 3


class Turn(NamedTuple):
    initial: str
    fault: str | None  # blank, duplicate or truncated

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")


def _edits(turns: list[Turn], place: int, state: int, closing: bool) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible at a place, by letter: letter, cost, next place, next state."""
    here = turns[place] if place < len(turns) else None
    if here:
        yield "D", DELETE, place + 1, state
    if here or closing:
        yield "I", INSERT, place, NEEDED[state][0]
    if here and not here.must_go:
        extra = BROKEN_OFF if here.fault else 0
        if here.initial in FOLLOWING[state]:
            yield "K", extra, place + 1, FOLLOWING[state][here.initial]
        yield "R", REROLE + extra, place + 1, NEEDED[state][0]


def least_costs(turns: list[Turn]) -> list[int]:
    """For each place, what the turns from there on cost at least.

    Turns that must go or break off have a price of their own. Beyond that, two
    neighbours that can't follow each other need an edit, and so does an
    unknown role; each turn counts in one such case only.
    """
    costs, price = [0], 0
    after, after_next = 0, 0  # least extra costs from the next staying turn on, and from the one after it
    following = None
    for turn in reversed(turns):
        if turn.must_go:
            price += DELETE
        else:
            price += BROKEN_OFF if turn.fault else 0
            change = DELETE - BROKEN_OFF if turn.fault else REROLE
            extra = after + (0 if turn.initial in ("s", "u", "a") else change)
            if following and turn.initial + following.initial not in LEGAL_PAIRS:
                other = DELETE - BROKEN_OFF if following.fault else REROLE
                extra = max(extra, after_next + min(change, other, INSERT))
            after, after_next, following = extra, after, turn
        costs.append(price + after)
    return costs[::-1]


def _within(turns: list[Turn], least: list[int], start: int, ends: tuple[int, ...], closing: bool, budget: int) -> tuple[str | None, float]:
    """The first repair within the budget, or None and by how much the nearest miss exceeded it."""
    failed: dict[tuple[int, int], int] = {}
    letters: list[str] = []
    missing = inf
    last = ends[0] if ends[0] == ends[-1] <= SYSTEM else ASSISTANT  # there is no way back to a start without user turns
    open_places = [(0, start, budget, _edits(turns, 0, start, closing))]
    while open_places:
        place, state, left, edits = open_places[-1]
        edit = next(edits, None)
        if edit is None:
            failed[place, state] = left
            open_places.pop()
            if letters:
                letters.pop()
            continue
        letter, cost, place, state = edit
        left -= cost
        if state > last:
            continue
        if left < least[place]:
            missing = min(missing, least[place] - left)
        elif failed.get((place, state), -1) < left:
            letters.append(letter)
            if place == len(turns) and state in ends:
                return "".join(letters), 0
            open_places.append((place, state, left, _edits(turns, place, state, closing)))
    return None, missing


def cheapest_edits(turns: list[Turn], start: int = NOTHING, end: int | None = None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from the start state over all turns to the end state.

    Without an end state, the edits complete the conversation, with turns
    inserted after the last one where needed. None if the end can't be reached.
    """
    if end == NOTHING and start != NOTHING:
        return None
    if end == SYSTEM and start != SYSTEM and (start != NOTHING or not any(t.initial == "s" and not t.must_go for t in turns)):
        return None
    if not turns:
        return 0, ""
    least = least_costs(turns)
    if end in (NOTHING, SYSTEM):  # all turns go, but for one that may open the conversation
        kept = DELETE if start != end else 0
        least = [max(bound, DELETE * (len(turns) - place) - kept) for place, bound in enumerate(least)]
    budget = least[0]
    while True:
        letters, missing = _within(turns, least, start, COMPLETE if end is None else (end,), end is None, budget)
        if letters is not None:
            return budget, letters
        budget += int(missing)


def apply_edits(turns: list[dict], letters: str, state: int) -> Iterator[dict]:
    """The turns after the edits."""
    rows = iter(turns)
    for letter in letters:
        turn = next(rows) if letter != "I" else {"role": "", "text": ""}
        if letter == "K":
            state = FOLLOWING[state][turn["role"][0]]
            yield turn
        elif letter != "D":
            state, role = NEEDED[state]
            yield {"role": role, "text": turn["text"]}


def find_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its first ``fault``: blank, duplicate, truncated or null.

    A duplicate has the role and text of an earlier turn of its conversation.
    """
    said = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    said = written(said.withColumn("row", F.monotonically_increasing_id()), "turns").withColumn("digest", F.sha2("text", 256))
    order = F.struct(F.col("turn").isNotNull(), "turn", "row")
    repeated = said.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min_by("row", order).alias("first_row"), F.count(F.lit(1)).alias("times")
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("row") != F.col("first_row"), "duplicate")
        .when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return said.join(repeated.where("times > 1"), same, "left").select("conv_id", "turn", "role", "text", "row", fault.alias("fault"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], fields: list[tuple[str, pa.DataType]], size: int = 16) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(some, schema=pa.schema(fields))


def _cut(rows: Iterator[dict], size: int) -> Iterator[tuple[list[dict], bool]]:
    """Cut the sorted turns of a partition into segments, and tell which are certainly whole conversations.

    The first and last conversation of a partition may go on in the next one.
    """
    part, chars, from_start = [], 0, False
    for row in rows:
        new = bool(part) and row["conv_id"] != part[0]["conv_id"]
        if new or len(part) == size or chars > SEGMENT_CHARS:
            yield part, from_start and new
            part, chars, from_start = [], 0, new
        part.append(row)
        chars += len(row["text"])
    if part:
        yield part, False


def _segment(rows: list[dict], whole: bool) -> dict:
    turns = [Turn(r["role"][:1], r["fault"]) for r in rows]
    initials = [t.initial for t in turns]
    ways = [(NOTHING, None)] if whole else [(start, end) for start in STATES for end in STATES]
    found = [(start, end, cheapest_edits(turns, start, end)) for start, end in ways]
    return {
        "conv_id": rows[0]["conv_id"],
        "place": rows[0]["place"],
        "turns": [{"role": r["role"], "text": r["text"]} for r in rows],
        **{fault: sum(t.fault == fault for t in turns) for fault in COUNTS[:3]},
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "first": initials[0],
        "last": initials[-1],
        "routes": [{"start": start, "end": end, "cost": way[0], "letters": way[1]} for start, end, way in found if way],
    }


def segments(turns: DataFrame, size: int = SEGMENT_TURNS) -> DataFrame:
    """The turns in order, in segments of at most ``size`` with the cheapest edits for every way through each.

    Turns are ordered by ``turn``, nulls first, and those with the same number by role and text.
    """
    order = ["conv_id", "turn", "role", "text", "row"]
    placed = find_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("conv_id", "role", "text", "fault", F.monotonically_increasing_id().alias("place"))

    id_type = turns.schema["conv_id"].dataType
    numbers = ["place", *COUNTS]
    fields = [("conv_id", to_arrow_type(id_type)), *((c, pa.int64()) for c in numbers), ("first", pa.string()), ("last", pa.string()), ("turns", TURNS), ("routes", ROUTES)]
    schema = f"conv_id {id_type.simpleString()}, {' long, '.join(numbers)} long, first string, last string, turns {TURNS_SQL}, routes {ROUTES_SQL}"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_segment(part, whole) for part, whole in _cut(_rows(batches), size)), fields)

    return written(placed.mapInArrow(search, schema), "segments")


def _chain(parts: Iterator[dict]) -> Iterator[dict]:
    """Pick the way through each segment of a conversation, given from the last segment to the first.

    For every state before a segment, the cheapest way to the conversation's
    end is kept; ways that cost the same differ within the segment, because
    the same letters lead to the same state.
    """
    best = {state: (cost, letters, None) for state, (cost, letters) in ENDINGS.items()} | {None: (0, "", None)}
    following = None
    for part in parts:
        ways = {}
        for route in part["routes"]:
            cost, ending, after = best[route["end"]]
            letters = route["letters"] + (ending if following is None else "")
            way = (route["cost"] + cost, letters, (part["place"], route["start"], letters, after))
            ways[route["start"]] = min(ways.get(route["start"], way), way, key=lambda w: w[:2])
        if following is None:
            counts = dict.fromkeys(COUNTS, 0)
        elif part["last"] + following["first"] not in LEGAL_PAIRS:
            counts["illegal"] += 1
        counts = {c: counts[c] + part[c] for c in COUNTS}
        best, following = {start: (cost, "", step) for start, (cost, _, step) in ways.items()}, part
    cost, _, step = best[NOTHING]
    while step:  # totals stand in the first segment's row
        place, start, letters, step = step
        yield {"conv_id": following["conv_id"], "place": place, "start": start, "letters": letters, "cost": cost, **counts}
        cost, counts = 0, dict.fromkeys(COUNTS, 0)


def chosen_edits(parts: DataFrame) -> DataFrame:
    """The edits of each segment that together repair its conversation, with the conversation's counts and cost in its first."""
    needed = parts.select("conv_id", "place", "routes", "first", "last", *COUNTS)
    ordered = needed.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place"))
    id_type = parts.schema["conv_id"].dataType
    numbers = ["place", "start", "cost", *COUNTS]
    fields = [("conv_id", to_arrow_type(id_type)), *((c, pa.int64()) for c in numbers), ("letters", pa.string())]
    schema = f"conv_id {id_type.simpleString()}, {' long, '.join(numbers)} long, letters string"

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=lambda r: r["conv_id"])
        yield from _batches((row for _, parts in conversations for row in _chain(parts)), fields, 10_000)

    return written(ordered.mapInArrow(choose, schema), "edits")


def repair(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> tuple[DataFrame, DataFrame]:
    """Repair conversations; returns a report and the repaired turns.

    ``turns`` needs ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``.
    Null roles and texts count as empty, null ids as one conversation, and
    turns without a number come first. The report has a row for each
    conversation: ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours that can't follow each other), ``cost``
    and ``audit`` (the letters of the edits). The repaired turns have ``conv_id``,
    ``role`` and ``text``; ``segment`` and ``number`` give their order.
    """
    parts = segments(turns, segment_turns)
    edits = chosen_edits(parts)
    pieces = F.sort_array(F.collect_list(F.struct("place", "letters")))
    totals = edits.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in (*COUNTS, "cost")), F.array_join(F.transform(pieces, lambda p: p["letters"]), "").alias("audit")
    )
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy(F.col("conv_id").alias("id")).agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    report = totals.join(gaps, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", "gaps", *COUNTS, "cost", "audit")

    id_type = turns.schema["conv_id"].dataType
    fields = [("conv_id", to_arrow_type(id_type)), ("place", pa.int64()), ("turns", TURNS)]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changed = ({"conv_id": r["conv_id"], "place": r["place"], "turns": list(apply_edits(r["turns"], r["letters"], r["start"]))} for r in _rows(batches))
        yield from _batches(changed, fields)

    chosen = parts.select("conv_id", "place", "turns").join(edits.select("place", "start", "letters"), "place")
    repaired = chosen.mapInArrow(edit, f"conv_id {id_type.simpleString()}, place long, turns {TURNS_SQL}")
    return report, repaired.select("conv_id", F.col("place").alias("segment"), F.posexplode("turns").alias("number", "said")).select(
        "conv_id", "segment", "number", "said.role", "said.text"
    )


def text_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, joined by newlines.

    A hash needs its text in order, so one task reads a conversation, but it
    never holds more than a batch of it.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "number")
    id_type = repaired.schema["conv_id"].dataType
    fields = [("conv_id", to_arrow_type(id_type)), ("digest", pa.string())]

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conversation, lines in groupby(rows, key=lambda r: r["conv_id"]):
            digest, joint = hashlib.sha256(), ""
            for line in lines:
                digest.update(f"{joint}{line['role']}:{line['text']}".encode())
                joint = "\n"
            yield {"conv_id": conversation, "digest": digest.hexdigest()}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(digests(_rows(batches)), fields, 10_000)

    return ordered.mapInArrow(hashed, f"conv_id {id_type.simpleString()}, digest string")
