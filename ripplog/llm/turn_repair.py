"""Repair of broken conversations by a generalised LR parser with weighted edits.

A sound conversation is a system turn or none, then user and assistant turns in pairs:

    Chat  -> (nothing) | Pairs | system Pairs
    Pairs -> user assistant | Pairs user assistant

The parser reads the turns of a conversation in order. On each it may keep the turn, rerole it to user or
assistant, or delete it, and between turns it may insert an empty one. All choices live side by side in a
graph-structured stack. Tops in the same parser state can go on in the same ways, so they merge into the
one with the least cost and, of equal costs, the least audit: the initials of its edits in order
(``K`` keep, ``R`` rerole, ``D`` delete, ``I`` insert).

Long conversations are cut into blocks of turn numbers. Each block is parsed from every state that the stack
can be in before it, in a task of its own; a pass over the blocks' costs then picks the way through them.

Null roles and texts count as empty, and a null turn comes first. Turns of one number are ordered by role and
contents. A turn is faulty if its text is blank, if its role and text occurred earlier in the conversation,
or if its text doesn't end in ``.``, ``!`` or ``?``; the first of these that holds counts. Roles are judged by
their first letter, and an empty role is never kept. An empty table gives no rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplog.session import materialize

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
UNFINISHED = 1

#: The parser's tables for the grammar above. SHIFT: the state after a role's first letter is read.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
#: REDUCE: how many letters of the stack become ``Pairs`` in a state; GOTO: the state after that.
REDUCE = {5: 2, 7: 3}
GOTO = {0: 3, 1: 4}
#: States in which a conversation may end.
ACCEPT = (0, 3, 4)
#: A stack for each state that can be on top between two turns.
STACKS = {0: (0,), 1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (0, 1, 4), 6: (0, 3, 6)}

Tops = dict[int, tuple[int, str, tuple[int, ...]]]  # state on top: cost, audit, stack

FAULTS = {"B": "blank", "D": "duplicate", "T": "truncated"}
WHITE_SPACE = " \t\n\v\f\r"
#: Blocks hold 2 to the power of this many turn numbers.
BLOCK_BITS = 12


def _read(stack: tuple[int, ...], letter: str) -> tuple[int, ...] | None:
    """The stack after a letter, or none where the grammar doesn't allow it."""
    state = SHIFT.get((stack[-1], letter))
    if state is None:
        return None
    stack = (*stack, state)
    if state in REDUCE:
        below = stack[:-REDUCE[state]]
        stack = (*below, GOTO[below[-1]])
    return stack


def _offer(tops: Tops, cost: int, audit: str, stack: tuple[int, ...] | None) -> bool:
    """Merge a stack into the tops; true if it is now the best of its state."""
    if stack is None or (stack[-1] in tops and tops[stack[-1]][:2] <= (cost, audit)):
        return False
    tops[stack[-1]] = (cost, audit, stack)
    return True


def _with_inserts(tops: Tops) -> Tops:
    waiting = list(tops.values())
    while waiting:
        cost, audit, stack = waiting.pop()
        for letter in "ua":
            longer = _read(stack, letter)
            if _offer(tops, cost + INSERT, audit + "I", longer):
                waiting.append(tops[longer[-1]])
    return tops


def parse(kinds: str, tops: Tops) -> Tops:
    """The tops after a run of turns. Each turn is two letters: its role's initial, and its fault.

    Faults are the letters of ``FAULTS``, or ``.`` for none.
    """
    for role, fault in zip(kinds[::2], kinds[1::2]):
        after: Tops = {}
        for cost, audit, stack in tops.values():
            _offer(after, cost + DELETE, audit + "D", stack)
            if fault in "BD":
                continue
            cost += UNFINISHED if fault == "T" else 0
            _offer(after, cost + KEEP, audit + "K", _read(stack, role))
            for letter in "ua":
                _offer(after, cost + REROLE, audit + "R", _read(stack, letter))
        tops = _with_inserts(after)
    return tops


@lru_cache(maxsize=50_000)
def block_costs(kinds: str, first: bool) -> str:
    """For each state before a block and each after it, the cheapest cost and audit, as JSON.

    Turns are inserted after those of a block, and in the first block also before them.
    """
    entries = {0: _with_inserts({0: (0, "", (0,))})} if first else {s: {s: (0, "", stack)} for s, stack in STACKS.items()}
    ways = {entry: {state: top[:2] for state, top in parse(kinds, tops).items()} for entry, tops in entries.items()}
    return json.dumps(ways)


def _known(letter: Column) -> Column:
    return F.when(letter.isin("s", "u", "a"), letter).otherwise("-")


def _placed(turns: DataFrame, conversation: str) -> DataFrame:
    """Rows with their block, and a key of their contents by which turns of one number are ordered."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        F.col(conversation).alias("conversation"), F.coalesce(F.shiftright(F.col("turn").cast("bigint"), BLOCK_BITS), F.lit(-(1 << 62))).alias("block"), "turn",
        role.alias("role"), text.alias("text"), F.md5(F.concat_ws("\n", role, text)).alias("key"))


def _faults(placed: DataFrame) -> DataFrame:
    """Rows without their texts, with each one's first fault."""
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    facts = placed.select("conversation", "block", "turn", "role", "key", end.alias("end"))
    earlier = F.row_number().over(Window.partitionBy("conversation", "key").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("end") == "", "B").when(earlier, "D").when(~F.col("end").isin(".", "!", "?"), "T").otherwise(".")
    return facts.withColumn("fault", fault)


def _choose_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through each conversation's blocks in order and share out the cheapest audit among them."""
    names = ["conversation", "block", "edits", "placed", "system", "cost", "illegal"]

    def finish(blocks: list[tuple]) -> list[tuple]:
        tops, illegal, last = {0: (0, "")}, 0, None
        for _, _, kinds, ways in blocks:
            after: dict[str, tuple[int, str]] = {}
            for entry, exits in json.loads(ways).items():
                if int(entry) not in tops:
                    continue
                cost, audit = tops[int(entry)]
                for state, (more, edits) in exits.items():
                    after[state] = min(after.get(state, (cost + more, audit + edits)), (cost + more, audit + edits))
            tops = {int(state): best for state, best in after.items()}
            roles = kinds[::2]
            illegal += sum(a + b not in ("su", "ua", "au") for a, b in zip((last or "") + roles, roles if last else roles[1:]))
            last = roles[-1]
        cost, audit = min(tops[state] for state in ACCEPT if state in tops)
        system = (len(audit) - audit.count("D")) % 2 == 1
        shares, at, placed = [], 0, 0
        for conversation, block, kinds, _ in blocks:
            start, left = at, len(kinds) // 2
            while at < len(audit) and (left or audit[at] == "I"):
                left -= audit[at] != "I"
                at += 1
            edits = audit[start:at]
            shares.append((conversation, block, edits, placed, system, cost, illegal))
            placed += len(edits) - edits.count("D")
        return shares

    held: list[tuple] = []
    for batch in batches:
        done: list[tuple] = []
        for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if held and row[0] != held[0][0]:
                done += finish(held)
                held = []
            held.append(row)
        kept = batch.schema
        yield _rows(done, names, kept)
    if held:
        yield _rows(finish(held), names, kept)


def _rows(rows: list[tuple], names: list[str], like: pa.Schema) -> pa.RecordBatch:
    types = [like.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(types), types)], names)


def read_blocks(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per block of a conversation: the ``kinds`` of its turns in order, its faults and its turn numbers."""
    kind = F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn", "key", (F.col("fault") == "D").alias("again"),
        F.concat(_known(F.substring("role", 1, 1)), "fault").alias("kind"))
    return _faults(_placed(turns, conversation)).groupBy("conversation", "block").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(kind)), lambda k: k["kind"]), "").alias("kinds"),
        *(F.count_if(F.col("fault") == letter).alias(name) for letter, name in FAULTS.items()),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).cast("bigint").alias("numbers"))


def plan_repairs(blocks: DataFrame) -> DataFrame:
    """The edits of each block, with the ``cost`` and the ``illegal`` neighbours of its whole conversation.

    ``placed`` turns stand before the block in the repaired conversation; ``system`` tells whether that has a system turn.
    """
    first = F.col("block") == F.min("block").over(Window.partitionBy("conversation"))

    @F.arrow_udf("string")
    def costs(kinds: pa.Array, firsts: pa.Array) -> pa.Array:
        return pa.array(map(block_costs, kinds.to_pylist(), firsts.to_pylist()), pa.string())

    priced = blocks.withColumn("first", first).select("conversation", "block", "kinds", costs("kinds", "first").alias("ways"))
    ordered = priced.repartition("conversation").sortWithinPartitions("conversation", "block")
    kind_of_id = blocks.schema["conversation"].dataType.simpleString()
    return ordered.mapInArrow(
        _choose_ways, f"conversation {kind_of_id}, block bigint, edits string, placed bigint, system boolean, cost bigint, illegal bigint")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit the turns of each block. A block's plan comes before its turns."""
    edits, placed, system, at = "", 0, False, 0

    def role_of(position: int) -> str:
        return "system" if system and position == 0 else ("assistant", "user")[(position - system) % 2 == 0]

    for batch in batches:
        out: list[tuple] = []
        columns = [batch.column(name).to_pylist() for name in ("conversation", "role", "text", "edits", "placed", "system")]

        def insert_due(conversation) -> None:
            nonlocal at, placed
            while at < len(edits) and edits[at] == "I":
                out.append((conversation, placed, role_of(placed), "", "I"))
                at, placed = at + 1, placed + 1

        for conversation, role, text, plan, before, has_system in zip(*columns):
            if plan is not None:
                edits, placed, system, at = plan, before, has_system, 0
            else:
                edit = edits[at]
                at += 1
                if edit != "D":
                    out.append((conversation, placed, role if edit == "K" else role_of(placed), text, edit))
                    placed += 1
            insert_due(conversation)
        types = [batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.record_batch(
            [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, types)], ["conversation", "position", "role", "text", "edit"])


def repaired_turns(turns: DataFrame, plan: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns that remain or are added: ``position`` from 0, ``role``, ``text`` and the ``edit`` that placed them."""
    rows = _placed(turns, conversation).withColumn("is_turn", F.lit(1))
    steps = plan.select("conversation", "block", "edits", "placed", "system", F.lit(0).alias("is_turn"))
    both = steps.unionByName(rows, allowMissingColumns=True).repartition("conversation", "block")
    order = ["conversation", "block", "is_turn", F.asc_nulls_first("turn"), "key"]
    kind_of_id = turns.schema[conversation].dataType.simpleString()
    return both.sortWithinPartitions(*order).mapInArrow(
        _apply, f"conversation {kind_of_id}, position bigint, role string, text string, edit string").withColumnRenamed("conversation", conversation)


def repair_report(blocks: DataFrame, plan: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), faults, illegal neighbours, and the ``cost`` and ``audit`` of its repair."""
    both = blocks.join(plan.withColumnsRenamed({"conversation": "c", "block": "b"}), F.col("conversation").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("block", "edits"))), lambda p: p["edits"])
    return both.groupBy(F.col("conversation").alias(conversation)).agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"), *(F.sum(name).alias(name) for name in FAULTS.values()),
        F.max("illegal").alias("illegal"), F.max("cost").alias("cost"), F.array_join(parts, "").alias("audit"))


def repair(turns: DataFrame, conversation: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and the report on each."""
    blocks = materialize(read_blocks(turns, conversation))
    plan = materialize(plan_repairs(blocks))
    return repaired_turns(turns, plan, conversation), repair_report(blocks, plan, conversation)
