"""Repair of conversations: the cheapest edits that make the roles alternate properly.

A proper conversation is an optional system message and then one or more pairs of user and
assistant messages, or nothing at all. Rows are partitioned by conversation and sorted by turn, and
each task reads them as a stream. A dynamic program goes along: for each of four states it holds the
lowest cost so far and how the states' edits compare in order. Per message it writes four bytes that
say where each state came from. They and the messages spill to disk when a conversation is long, so
memory holds one byte per message of the conversation at hand.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
PROPER_PAIRS = {"su", "ua", "au"}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
NEW_ROLES = {"u": "user", "a": "assistant"}

# What the edited conversation ends with: nothing yet, a system, a user or an assistant message.
STATES = ["", "s", "u", "a"]
# Messages still to insert at the end.
MISSING = {"": 0, "s": 2, "u": 1, "a": 0}
# Edits of one message in ASCII order. An insertion stands before a kept or changed message only:
# before a deleted one it would cost the same later, with smaller letters in front.
EDITS = ["D", "IK", "IR", "K", "R"]
UNREACHED = 255
# A state this much dearer than the cheapest can't win any more: two insertions and a deletion make up for any lead.
HOPELESS = 20
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
SPILL_BYTES = 16_000_000
BLOCK_ROWS = 1 << 16
BATCH_ROWS = 1000


def next_role(state: str) -> str:
    """Initial of the message that must follow."""
    return "a" if state == "u" else "u"


def moves(state: str, fate: str) -> Iterator[tuple[int, int, str]]:
    """(cost, edit, next state) of each way to treat a message in a state.

    `fate` is "-" if the message must go, else its role's initial, in upper case if it is cut off.
    """
    yield DELETE, 0, state
    if fate == "-":
        return
    initial, extra = fate.lower(), TRUNCATED if fate.isupper() else 0
    for before, keep, price in ((state, 3, extra), (next_role(state), 1, extra + INSERT)):
        if initial == next_role(before) or initial + before == "s":
            yield price, keep, initial
        yield price + REROLE, keep + 1, next_role(before)


@lru_cache(maxsize=100_000)
def advance(costs: tuple, ranks: tuple, fate: str) -> tuple[int, tuple, tuple, bytes]:
    """One message on: the rise of the lowest cost, the states' costs above it, the order of their
    edits so far, and per state its predecessor and edit, in one byte each.

    Edits of two states never begin with each other, as both end in an edit of the same message, so
    their order stays settled whatever follows.
    """
    best: dict[str, tuple] = {}
    for place, state in enumerate(STATES):
        if costs[place] is None:
            continue
        for price, edit, after in moves(state, fate):
            found = (costs[place] + price, ranks[place], edit, place)
            best[after] = min(best.get(after, found), found)
    lowest = min(found[0] for found in best.values())
    best = {state: found for state, found in best.items() if found[0] - lowest < HOPELESS}
    order = sorted(best, key=lambda state: best[state][1:3])
    return (
        lowest,
        tuple(best[state][0] - lowest if state in best else None for state in STATES),
        tuple(order.index(state) if state in best else None for state in STATES),
        bytes(best[state][3] * len(EDITS) + best[state][2] if state in best else UNREACHED for state in STATES),
    )


class Conversation:
    """One conversation, read message by message; `finish` then settles its edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.size = self.turns = 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.costs, self.ranks = (0, None, None, None), (0, None, None, None)
        self.pointers, self.messages = SpooledTemporaryFile(SPILL_BYTES), SpooledTemporaryFile(SPILL_BYTES)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        initial, visible = role[:1], text.rstrip(SPACE)
        if self.last_initial is not None and self.last_initial + initial not in PROPER_PAIRS:
            self.illegal += 1
        self.last_initial = initial
        fate = initial if initial in ("s", "u", "a") else "o"
        if not visible:
            self.blank += 1
            fate = "-"
        elif repeated:
            self.duplicate += 1
            fate = "-"
        elif not visible.endswith(SENTENCE_ENDS):
            self.truncated += 1
            fate = fate.upper()
        rise, self.costs, self.ranks, pointers = advance(self.costs, self.ranks, fate)
        self.cost += rise
        self.size += 1
        self.pointers.write(pointers)
        pickle.dump((turn, role, text), self.messages)

    @property
    def gaps(self) -> int:
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns

    def finish(self) -> None:
        """Follow the pointers back from the cheapest end, the least edits in ASCII order among equals."""
        total, _, place = min(
            (cost + INSERT * MISSING[state], rank, place)
            for place, (state, cost, rank) in enumerate(zip(STATES, self.costs, self.ranks)) if cost is not None
        )
        self.cost += total
        self.missing = MISSING[STATES[place]]
        self.edits = bytearray(self.size)
        for block in range((self.size - 1) // BLOCK_ROWS, -1, -1):
            first = block * BLOCK_ROWS
            self.pointers.seek(first * len(STATES))
            steps = self.pointers.read(BLOCK_ROWS * len(STATES))
            for row in range(len(steps) // len(STATES) - 1, -1, -1):
                place, self.edits[first + row] = divmod(steps[row * len(STATES) + place], len(EDITS))
        self.pointers.close()

    @property
    def audit(self) -> str:
        return "".join(map(EDITS.__getitem__, self.edits)) + "I" * self.missing

    def edited(self) -> Iterator[tuple[str, int | None, str, str]]:
        """(edit, turn, role, text) of every message in order, deleted and inserted ones included."""
        self.messages.seek(0)
        state = ""
        for number in self.edits:
            turn, role, text = pickle.load(self.messages)
            for edit in EDITS[number]:
                if edit == "D":
                    yield edit, turn, role, text
                    continue
                state = role[0] if edit == "K" else next_role(state)
                if edit == "I":
                    yield edit, None, NEW_ROLES[state], ""
                else:
                    yield edit, turn, role if edit == "K" else NEW_ROLES[state], text
        self.messages.close()
        for _ in range(self.missing):
            state = next_role(state)
            yield "I", None, NEW_ROLES[state], ""


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    """The finished conversations of sorted rows; one may reach over any number of batches."""
    current = None
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            for conv_id, *message in zip(*(part[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "repeated"))):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        current.finish()
                        yield current
                    current = Conversation(conv_id)
                current.add(*message)
    if current is not None:
        current.finish()
        yield current


def in_order(messages: DataFrame) -> DataFrame:
    """Each conversation's messages by turn in one partition, repetitions of earlier ones marked."""
    rows = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    turn = F.col("turn").asc_nulls_first()
    same = Window.partitionBy("conv_id", "role", "text").orderBy(turn)
    marked = rows.withColumn("repeated", F.row_number().over(same) > 1)
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", turn, "role", "text", "repeated")


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches, each of limited length; the last two columns may hold long texts."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1]) + len(row[-2])
        if len(held) >= BATCH_ROWS or chars >= SPILL_BYTES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, own)) for own in held], schema)
            held, chars = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, own)) for own in held], schema)


def edited_messages(messages: DataFrame) -> DataFrame:
    """Every conversation after repair, message by message: conv_id, place, edit, turn, role, text.

    `edit` is K for a kept message, R for one given another role, I for an inserted empty one and D
    for a deleted one. Places count 1, 2, ... over what is left; deleted messages have none. The
    edits are those of `repair_report`.
    """
    result = StructType([messages.schema["conv_id"]]).add("place", "long").add("edit", "string")
    result = result.add("turn", "long").add("role", "string").add("text", "string")
    schema = to_arrow_schema(result)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation in conversations(batches):
            place = 0
            for edit, *message in conversation.edited():
                place += edit != "D"
                yield conversation.conv_id, None if edit == "D" else place, edit, *message

    return in_order(messages).mapInArrow(lambda batches: in_batches(rows(batches), schema), result)


def repair_report(messages: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text, one row per conversation.

    Needs conv_id, turn, role and text. A message is blank without visible characters, else
    duplicate if the conversation has the same role and text before it, else truncated if it
    doesn't end a sentence. Deleting a message costs 3, a new role or an inserted empty message 2,
    leaving a truncated message in 1; blank and duplicate ones must go. `audit` names the edits in
    order by K, R, I and D, the first in ASCII order among the cheapest. `gaps` counts missing turns
    between the first and the last, `illegal` neighbours that don't alternate. `repaired_sha256`
    digests the repaired `role:text` lines.

    A null role or text is one space. Null turns come first; messages of one turn follow each other
    by role and text. Rows with a null conv_id form one conversation. Other columns are left out.
    """
    result = StructType([messages.schema["conv_id"]])
    for name in COUNTS:
        result = result.add(name, "long")
    result = result.add("audit", "string").add("repaired_sha256", "string")
    schema = to_arrow_schema(result)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation in conversations(batches):
            digest, between = sha256(), ""
            for edit, _, role, text in conversation.edited():
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield conversation.conv_id, *(getattr(conversation, name) for name in COUNTS), conversation.audit, digest.hexdigest()

    return in_order(messages).mapInArrow(lambda batches: in_batches(rows(batches), schema), result)
