"""Repairing the turn structure of conversations at the least cost.

A sound conversation is an optional system message and then pairs of user and
assistant messages.  Every message is kept (free), given the other speaker (1) or
deleted (2); a missing message can be inserted anywhere (5), and a truncated one
that stays costs 5 more.  Blank messages and repeats must go.

The cheapest edits come from a divide and conquer search in linear space: costs
of reaching each of four states from the front and from the back meet in the
middle, the best crossing is fixed, and both halves are solved the same way.  A
conversation of any length is cut where Spark's sorted partitions end.  Each
piece is reduced to its costs between states, which chain into one path through
all pieces; then every piece is solved alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import SPACE, col
from carelake.llm.mixing import stored

# What stands before: nothing, a system message, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
KEEP, REROLE, DELETE, INSERT = "KRDI"
_RENAME, _REMOVE, _ADD, _TRUNCATED = 1, 2, 5, 5
# A letter per message: who speaks (system, user, assistant, other), and whether
# it is sound, truncated or has to go.
LETTERS = "suao" "SUAO" "0123"
_NEXT_SPEAKER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_SOUND_PAIRS = {"su", "ua", "au"}
# Messages to insert at the end, by state.
_MISSING_AT_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

Reached = tuple[tuple[int, int] | None, ...]  # per state: cost, and place in the order of audits


class Repair(NamedTuple):
    """`report`: a row per conversation; `messages`: the repaired conversations."""
    report: DataFrame
    messages: DataFrame


@lru_cache(None)
def _edits(letter: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The best way over one message, with what is inserted before it, from state to state."""
    speaker, kind = LETTERS.index(letter) % 4, LETTERS.index(letter) // 4
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state = before
        for added in range(3):
            ways = [(state, _REMOVE, DELETE)]
            if kind < 2:
                stays = _TRUNCATED * kind
                ways.append((_NEXT_SPEAKER[state], stays + _RENAME, REROLE))
                if (speaker == 0 and state == START) or (speaker in (1, 2) and _NEXT_SPEAKER[state] == speaker + 1):
                    ways.append((speaker + 1, stays, KEEP))
            for after, cost, name in ways:
                way = (cost + added * _ADD, INSERT * added + name)
                best[before, after] = min(way, best.get((before, after), way))
            state = _NEXT_SPEAKER[state]
    return best


@lru_cache(200_000)
def _forward(reached: Reached, letter: str) -> tuple[int, Reached]:
    """One message on: what all costs rose by, and the rest.

    No audit of a prefix starts another one, so their order settles all ties.
    """
    ways: dict[int, tuple[int, int, str]] = {}
    for (before, after), (cost, audit) in _edits(letter).items():
        if reached[before] is not None:
            way = (reached[before][0] + cost, reached[before][1], audit)
            ways[after] = min(way, ways.get(after, way))
    return _ranked(ways)


def _ranked(ways: dict[int, tuple]) -> tuple[int, Reached]:
    least = min(w[0] for w in ways.values())
    order = sorted(ways, key=lambda s: ways[s][1:])
    return least, tuple((ways[s][0] - least, order.index(s)) if s in ways else None for s in STATES)


@lru_cache(200_000)
def _backward(left: tuple[int | None, ...], letter: str) -> tuple[int | None, ...]:
    """One message back: costs to the end by state, up to a constant."""
    costs: dict[int, int] = {}
    for (before, after), (cost, _) in _edits(letter).items():
        if left[after] is not None:
            costs[before] = min(left[after] + cost, costs.get(before, 1 << 60))
    least = min(costs.values())
    return tuple(costs[s] - least if s in costs else None for s in STATES)


def transfer(letters: str, entry: int) -> list[tuple[int, int] | None]:
    """Cost, and order of audits, of getting from `entry` to each state over all messages."""
    total, reached = 0, tuple((0, 0) if s == entry else None for s in STATES)
    for letter in letters:
        rise, reached = _forward(reached, letter)
        total += rise
    return [None if r is None else (r[0] + total, r[1]) for r in reached]


def audit_between(letters: str, entry: int, leave: int) -> str:
    """The cheapest edits between two states, the first in ASCII order among equals."""
    found: list[str] = []
    todo = [(0, len(letters), entry, leave)]
    while todo:
        start, end, entry, leave = todo.pop()
        if start == end:
            continue
        if end - start == 1:
            found.append(_edits(letters[start])[entry, leave][1])
            continue
        middle = (start + end) // 2
        front = tuple((0, 0) if s == entry else None for s in STATES)
        for i in range(start, middle):
            front = _forward(front, letters[i])[1]
        back = tuple(0 if s == leave else None for s in STATES)
        for i in range(end - 1, middle - 1, -1):
            back = _backward(back, letters[i])
        crossing = min((front[s][0] + back[s], front[s][1], s) for s in STATES
                       if front[s] is not None and back[s] is not None)[2]
        todo += [(middle, end, crossing, leave), (start, middle, entry, crossing)]
    return "".join(found)


def path_over(pieces: list[list[list[tuple[int, int] | None]]]) -> tuple[int, list[int]]:
    """The cost of a conversation and the state before each of its pieces and after the last."""
    reached, offset, steps = ((0, 0), None, None, None), 0, []
    for piece in pieces:
        ways: dict[int, tuple[int, int, int]] = {}
        came: dict[int, int] = {}
        for before in STATES:
            for after in STATES:
                if reached[before] is not None and piece[before][after] is not None:
                    cost, place = piece[before][after]
                    way = (reached[before][0] + cost, reached[before][1], place)
                    if after not in ways or way < ways[after]:
                        ways[after], came[after] = way, before
        rise, reached = _ranked(ways)
        offset += rise
        steps.append(came)
    cost, _, state = min((r[0] + _MISSING_AT_END[s] * _ADD, r[1], s) for s, r in enumerate(reached) if r is not None)
    states = [state]
    for came in reversed(steps):
        states.append(came[states[-1]])
    return offset + cost, states[::-1]


def _speaker(letter: str) -> str:
    return LETTERS[LETTERS.index(letter) % 4]


def _unsound(pairs: Iterator[tuple[str, str]]) -> int:
    return sum(_speaker(a) + _speaker(b) not in _SOUND_PAIRS for a, b in pairs)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the path over a conversation needs of each piece.

    `costs` lists, for each state before the piece, cost and audit order of each
    state after it, -1 where there is no way.
    """
    for batch in batches:
        letters = batch["letters"].to_pylist()
        costs = [[[x for way in transfer(piece, s) for x in (way or (-1, -1))] for s in STATES] for piece in letters]
        yield pa.RecordBatch.from_arrays(
            [batch["conv"], batch["piece"], pa.array(costs, pa.list_(pa.list_(pa.int64()))),
             pa.array([_unsound(zip(x, x[1:])) for x in letters], pa.int64()),
             pa.array([x[0] for x in letters], pa.string()), pa.array([x[-1] for x in letters], pa.string())],
            ["conv", "piece", "costs", "unsound", "first", "last"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's cost, its unsound pairs and the states around each piece."""
    at = pa.struct([("piece", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32()), ("is_last", pa.bool_())])
    for batch in batches:
        costs, illegal, places = [], [], []
        for pieces in batch["pieces"].to_pylist():
            cost, states = path_over([[[(row[2 * s], row[2 * s + 1]) if row[2 * s] >= 0 else None for s in STATES]
                                       for row in p["costs"]] for p in pieces])
            costs.append(cost)
            illegal.append(sum(p["unsound"] for p in pieces)
                           + _unsound((a["last"], b["first"]) for a, b in zip(pieces, pieces[1:])))
            places.append([{"piece": p["piece"], "entry": entry, "leave": leave, "is_last": p is pieces[-1]}
                           for p, entry, leave in zip(pieces, states, states[1:])])
        yield pa.RecordBatch.from_arrays(
            [batch["conv"], pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()), pa.array(places, pa.list_(at))],
            ["conv", "cost", "illegal", "at"])


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's audit, with the messages that stay or are new: where, who speaks, which message."""
    entry = pa.struct([("place", pa.int64()), ("step", pa.int32()), ("speaker", pa.string()), ("source", pa.int64())])
    for batch in batches:
        audits, kept = [], []
        for letters, places, state, leave, last in zip(*[batch[c].to_pylist() for c in ("letters", "places", "entry", "leave", "is_last")]):
            audit = audit_between(letters, state, leave) + INSERT * (_MISSING_AT_END[leave] if last else 0)
            rows, i, step = [], 0, 0
            for edit in audit:
                place = places[min(i, len(places) - 1)] + (i == len(places))
                if edit == KEEP:
                    state = LETTERS.index(letters[i]) % 4 + 1
                    rows.append((place, step, None, place))
                elif edit != DELETE:
                    state = _NEXT_SPEAKER[state]
                    rows.append((place, step, _NAMES[state], place if edit == REROLE else None))
                i, step = (i, step + 1) if edit == INSERT else (i + 1, 0)
            audits.append(audit)
            kept.append([dict(zip(entry.names, r)) for r in rows])
        yield pa.RecordBatch.from_arrays([batch["conv"], batch["piece"], pa.array(audits, pa.string()),
                                          pa.array(kept, pa.list_(entry))], ["conv", "piece", "audit", "kept"])


def repair_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> Repair:
    """Finds faults in conversations and mends their structure.

    Messages follow each other by turn, nulls first; those of one turn by role and
    text.  Null roles and texts count as empty, and messages without a conversation
    id form one conversation.  Other columns are left out.

    `report` has, per conversation: gaps (turns missing between the first and the
    last), blank, duplicate and truncated messages (each counts for the first that
    applies; a duplicate has the role and text of an earlier message), illegal pairs
    of neighbours, cost, and audit: a letter for each edit (keep, rerole, delete,
    insert) of the cheapest repair, the first in ASCII order among equals.
    `messages` has the repaired conversations, in order of (conversation, place, step).
    An empty table gives empty results.
    """
    conv_type = messages.schema[conv_col].dataType.simpleString()
    rows = messages.select(col(conv_col).alias("conv"), col(turn_col).cast("long").alias("turn"),
                           F.coalesce(col(role_col).cast("string"), F.lit("")).alias("role"),
                           F.coalesce(col(text_col).cast("string"), F.lit("")).alias("text"),
                           F.monotonically_increasing_id().alias("tie"))  # spreads repeats of one message
    order = ["conv", "turn", "role", "text", "tie"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
                  .withColumn("place", F.monotonically_increasing_id() * 2), "conversations")

    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(
        F.col("role").startswith("a"), 2).otherwise(3)
    solid = F.rtrim("text", F.lit(SPACE))
    faults = rows.select("conv", "turn", "place", initial.alias("speaker"), (solid == "").alias("blank"),
                         (~F.substring(solid, -1, 1).isin(".", "!", "?")).alias("cut"))
    first = (rows.groupBy("conv", "role", F.sha2("text", 256).alias("said")).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    faults = faults.join(first, "place", "left").withColumn("repeat", F.col("first").isNull())
    kind = F.when(F.col("blank") | F.col("repeat"), 2).when(F.col("cut"), 1).otherwise(0)
    faults = faults.select(
        "conv", "turn", "place", F.shiftright("place", 34).alias("piece"),
        F.substring(F.lit(LETTERS), kind * 4 + F.col("speaker") + 1, F.lit(1)).alias("letter"), "blank",
        (~F.col("blank") & F.col("repeat")).alias("duplicate"), (kind == 1).alias("truncated"))
    faults = stored(faults, "faults")

    spread = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    counts = faults.groupBy("conv").agg(spread, *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    listed = F.sort_array(F.collect_list(F.struct("place", "letter")))
    pieces = (faults.groupBy("conv", "piece").agg(listed.alias("listed"))
              .select("conv", "piece", F.array_join("listed.letter", "").alias("letters"), F.col("listed.place").alias("places")))
    tables = pieces.select("conv", "piece", "letters").mapInArrow(
        _pieces, f"conv {conv_type}, piece long, costs array<array<long>>, unsound long, first string, last string")
    whole = F.sort_array(F.collect_list(F.struct("piece", "costs", "unsound", "first", "last"))).alias("pieces")
    paths = stored(tables.groupBy("conv").agg(whole).mapInArrow(
        _paths, f"conv {conv_type}, cost long, illegal long, "
                "at array<struct<piece: long, entry: int, leave: int, is_last: boolean>>"), "paths")
    ends = paths.select(F.col("conv").alias("c"), F.explode("at").alias("at")).select("c", "at.*").withColumnRenamed("piece", "p")
    placed = pieces.join(ends, F.col("conv").eqNullSafe(F.col("c")) & (F.col("piece") == F.col("p"))).drop("c", "p")
    solved = stored(placed.mapInArrow(
        _solved, f"conv {conv_type}, piece long, audit string, "
                 "kept array<struct<place: long, step: int, speaker: string, source: long>>"), "edits")

    audits = solved.groupBy("conv").agg(F.array_join(F.sort_array(F.collect_list(F.struct("piece", "audit")))["audit"], "").alias("audit"))
    named = [F.col("conv").alias(conv_col)]
    both = counts.join(paths.select(F.col("conv").alias("c"), "cost", "illegal"), F.col("conv").eqNullSafe(F.col("c"))).drop("c")
    both = both.join(audits.withColumnRenamed("conv", "c"), F.col("conv").eqNullSafe(F.col("c")))
    report = both.select(*named, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    kept = solved.select("conv", F.explode("kept").alias("k")).select("conv", "k.*")
    texts = rows.select(F.col("place").alias("source"), "role", "text")
    repaired = kept.join(texts, "source", "left").select(
        *named, "place", "step", F.coalesce("speaker", "role").alias(role_col), F.coalesce("text", F.lit("")).alias(text_col))
    return Repair(report, repaired)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each group's lines; groups arrive one after the other, lines in order."""
    group, digest = None, None
    done: tuple[list, list] = ([], [])
    kinds = None
    for batch in batches:
        kinds = batch.schema.field(0).type
        for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or key != group:
                if digest is not None:
                    done[0].append(group)
                    done[1].append(digest.hexdigest())
                group, digest = key, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(done[0], kinds), pa.array(done[1], pa.string())], ["conv", "digest"])
        done = ([], [])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([group], kinds), pa.array([digest.hexdigest()])], ["conv", "digest"])


def conversation_digests(repaired: DataFrame, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each repaired conversation, written as `role:text` lines.

    A digest needs its text in order, so one task reads a conversation, however
    long, message by message.
    """
    kind = repaired.schema[conv_col].dataType.simpleString()
    ordered = repaired.repartition(col(conv_col)).sortWithinPartitions(col(conv_col), "place", "step")
    return ordered.select(col(conv_col), F.concat(col(role_col), F.lit(":"), col(text_col)).alias("line")).mapInArrow(
        _digests, f"`{conv_col}` {kind}, digest string")
