"""Repair of conversations whose turns are out of order, by the auction shortest-path algorithm.

A sound conversation has an optional system turn and then user and assistant
turns in pairs, or no turn at all. Edits make one of any other: a turn is kept,
gets another role or is deleted, and an empty turn may be inserted. The cheapest edits
are a shortest path over a lattice: a node is a number of turns read and the role
that came last, an arc is an edit with its cost.

The auction keeps a price per node, at most the cost from there to the end, and a
path from the start. At the path's last node, the cheapest arc plus the price behind it
either extends the path or, where it exceeds the node's own price, raises that price and
takes the node off the path. When the path reaches the end, its prices are costs and
every cheapest path runs over tight arcs, whose cost equals the difference of
prices. Of these paths the one with the least letters is traced.

The lattice is solved in blocks of turns, from the last to the first: the prices at
the start of a block are the prices at the end of the one before. Of a long
conversation a task so holds one byte per turn and the edits, never the texts.

Turns are ordered by turn (null first), then role and a digest of the text, so
repeated turns lie side by side. A null or empty text is blank. A null role is no
role that can stay. Conversations of one turn or of millions are repaired alike;
extra columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import and_, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docweave.llm.common import SPACES, materialized

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Turns of a block of the lattice.
BLOCK = 8

# The role that came last: none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
# What may follow: by a new or inserted turn, and by the initial of a kept one.
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# One character per turn: the initial of its role, upper case if it is truncated, or a turn that must go.
GONE = "-"
OTHER = "o"


def _arcs(turns: str, node: tuple[int, int], last: bool) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Letter, cost and target of the edits possible at a node, by letter."""
    i, role = node
    if i < len(turns):
        yield DELETE, DELETE_COST, (i + 1, role)
    if i < len(turns) or last:
        yield INSERT, INSERT_COST, (i, NEXT[role])
    if i < len(turns) and turns[i] != GONE:
        more = TRUNCATED_COST if turns[i].isupper() else 0
        kept = KEPT.get((role, turns[i].lower()))
        if kept is not None:
            yield KEEP, more, (i + 1, kept)
        yield REROLE, REROLE_COST + more, (i + 1, NEXT[role])


def _least_prices(turns: str) -> dict[tuple[int, int], int]:
    """Prices to begin with: what the faults of the turns to come cost in any case."""
    price, ahead = {}, 0
    for i in reversed(range(len(turns))):
        ahead += DELETE_COST if turns[i] == GONE else TRUNCATED_COST if turns[i].isupper() else 0
        price |= {(i, role): ahead for role in NEXT}
    return price


def _auction(turns: str, ends: tuple[int | None, ...], last: bool, start: int, price: dict) -> None:
    """Raises `price` until it holds the cost from the start to the end.

    `ends` has the cost from each role at the end of the block on, null where none leads on.
    """
    goal = (len(turns) + 1, NONE)
    path = [(0, start)]
    while path[-1] != goal:
        node = path[-1]
        ways = [(cost + price.get(to, 0), to) for _, cost, to in _arcs(turns, node, last)]
        if node[0] == len(turns) and ends[node[1]] is not None:
            ways.append((ends[node[1]], goal))
        best, to = min(ways)
        if price.get(node, 0) < best:
            price[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(to)


@lru_cache(maxsize=1 << 16)
def costs(turns: str, ends: tuple[int | None, ...], last: bool) -> tuple[int, ...]:
    """The least cost from every role at the start of a block to the end."""
    price = _least_prices(turns)
    for role in NEXT:
        _auction(turns, ends, last, role, price)
    return tuple(price.get((0, role), 0) for role in NEXT)


@lru_cache(maxsize=1 << 16)
def trace(turns: str, ends: tuple[int | None, ...], last: bool, start: int) -> tuple[str, int, int]:
    """The least letters among the cheapest edits of a block, the role after it, and the cost from its start on."""
    price = _least_prices(turns)
    _auction(turns, ends, last, start, price)
    dead = set()

    def tight(node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int]]]:
        for letter, cost, to in _arcs(turns, node, last):
            if price.get(node, 0) == cost + price.get(to, 0) and to not in dead:
                yield letter, to

    path, letters = [(0, start)], []
    while True:
        node = path[-1]
        if node[0] == len(turns) and ends[node[1]] == price.get(node, 0):
            return "".join(letters), node[1], price.get((0, start), 0)
        letter, to = min(tight(node), default=(None, None))
        if letter:
            path.append(to)
            letters.append(letter)
        else:
            # Tight arcs may lead where no cheapest path goes on.
            dead.add(path.pop())
            letters.pop()


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of equal ones the least letters."""
    blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)] or [""]
    ends, base = [(0, None, None, 0)], 0
    for i in range(len(blocks) - 1, 0, -1):
        # Prices count from the least one on, so that equal blocks are solved once.
        found = costs(blocks[i], ends[-1], i == len(blocks) - 1)
        base += min(found)
        ends.append(tuple(c - min(found) for c in found))
    role, letters = NONE, []
    for i, block in enumerate(blocks):
        part, role, ahead = trace(block, ends.pop(), i == len(blocks) - 1, role)
        letters.append(part)
        total = total if i else base + ahead
    return total, "".join(letters)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with what orders them: at (nulls first), initial, and a digest of the text."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id", "turn", "role", "text",
        F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise(OTHER).alias("initial"),
        F.xxhash64(text, F.lit(1)).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"),
    )


ORDER = ["turn", "role", "text_a", "text_b"]


def _marked(turns: DataFrame) -> DataFrame:
    """One row per distinct turn of a conversation, with how often it lies there, and its faults."""
    rows = _ordered(turns)
    end = F.substring(F.btrim("text", F.lit(SPACES)), -1, 1)
    same = rows.withColumns({"blank": F.coalesce(end == "", F.lit(True)), "truncated": ~end.isin(".", "!", "?")})
    same = same.groupBy("conv_id", *ORDER, "initial", "blank", "truncated").agg(F.count(F.lit(1)).alias("n"))
    said = ["conv_id", "role", "text_a", "text_b"]
    first = same.groupBy(*said).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"), F.count(F.lit(1)).alias("turns"))
    first = materialized(first.where("turns > 1").select(*[F.col(c).alias(f"first_{c}") for c in said], F.col("first.turn").alias("first_turn"), "turns"))
    found = same.join(first, reduce(and_, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in said]), "left")
    repeated = F.col("turns").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first_turn"))
    return found.withColumn("repeated", repeated)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 12) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of each conversation, the first column, as they come."""
    return groupby((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), itemgetter(0))


def _judged(conv_id: object, rows: Iterator[tuple]) -> tuple:
    """Counts of faults and the cheapest edits of one conversation."""
    turns = []
    faults = Counter()
    lowest = highest = before = None
    distinct = illegal = 0
    for _, turn, initial, blank, truncated, repeated, n in rows:
        if turn is not None and turn != highest:
            lowest, highest, distinct = (turn if lowest is None else lowest), turn, distinct + 1
        for copy in range(n):
            fault = "blank" if blank else "duplicate" if repeated or copy else "truncated" if truncated else None
            faults[fault] += 1
            turns.append(GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
    cost, edits = cheapest_edits("".join(turns))
    gaps = 0 if lowest is None else highest - lowest + 1 - distinct
    return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits


def judge(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps (missing turn numbers), blank, duplicate and truncated
    turns, illegal neighbours, and the cost and letters of the cheapest edits.

    `turns` has conv_id, turn, role and text. Each turn counts with its first fault only.
    """
    kind = dict(turns.dtypes)["conv_id"]
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType.fromDDL(f"conv_id {kind}, " + ", ".join(f"{n} long" for n in numbers) + ", edits string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_judged(conv_id, rows) for conv_id, rows in _conversations(batches)), arrow)

    rows = _marked(turns).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return rows.select("conv_id", "turn", "initial", "blank", "truncated", "repeated", "n").mapInArrow(run, schema)


def _edited(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of one conversation after its edits, which the first row holds."""
    _, edits, *_ = next(rows)
    state, place = NONE, 0
    for letter in edits:
        role, text = None, ""
        if letter != INSERT:
            _, _, role, text = next(rows)
        if letter == DELETE:
            continue
        if letter == KEEP:
            state = KEPT[state, role[0]]
        else:
            state = NEXT[state]
            role = ROLES[state]
        yield conv_id, place, role, text
        place += 1


def repair(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of the repaired conversations.

    `judged` is what `judge` gives for the same turns. The turns of a conversation
    lie in one partition, one after another.
    """
    schema = T.StructType.fromDDL(f"conv_id {dict(turns.dtypes)['conv_id']}, place long, role string, text string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((turn for conv_id, rows in _conversations(batches) for turn in _edited(conv_id, rows)), arrow)

    # The edits of a conversation come before its turns.
    rows = _ordered(turns).withColumn("edits", F.lit(None).cast("string"))
    rows = rows.unionByName(judged.select("conv_id", "edits"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("edits").isNull(), *ORDER)
    return rows.select("conv_id", "edits", "role", "text").mapInArrow(run, schema)
