"""Conversation repair against a search through all cheap edits. All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import Counter

from shelfcast.llm import conversation_repair
from shelfcast.llm.conversation_repair import edited_messages, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, repeated int, place string"
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Faults and the cheapest edits of one conversation, found by trying edits in order of cost."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults = []
    for place, (_, role, text) in enumerate(rows):
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        seen = (role, text) in [row[1:] for row in rows[:place]]
        faults.append("blank" if not visible else "duplicate" if seen else "" if visible[-1] in ".!?" else "truncated")
    queue, best = [(0, "", 0, ())], None
    while queue:
        cost, audit, place, out = heapq.heappop(queue)
        if place == len(rows) and re.fullmatch("(s?(ua)+)?", initials(out)):
            best = cost, audit, out
            break
        if len(out) < 2 * len(rows) + 2:
            for role in NAMES.values():
                queue_up(queue, cost + 2, audit + "I", place, (*out, (role, "")))
        if place < len(rows):
            _, role, text = rows[place]
            heapq.heappush(queue, (cost + 3, audit + "D", place + 1, out))
            if faults[place] not in ("blank", "duplicate"):
                extra = faults[place] == "truncated"
                queue_up(queue, cost + extra, audit + "K", place + 1, (*out, (role, text)))
                for new in NAMES.values():
                    queue_up(queue, cost + 2 + extra, audit + "R", place + 1, (*out, (new, text)))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    count = Counter(faults)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in best[2]).encode()).hexdigest()
    return (gaps, count["blank"], count["duplicate"], count["truncated"], sum(p not in ("su", "ua", "au") for p in pairs),
            best[0], best[1], digest)


def initials(messages):
    """Role initials; a message without a role has none that could fit."""
    return "".join(role[:1] or "?" for role, _ in messages)


def queue_up(queue, cost, audit, place, out):
    """Only what can still become a proper conversation is followed."""
    if re.fullmatch("s?(ua)*u?", initials(out)):
        heapq.heappush(queue, (cost, audit, place, out))


def random_rows(seed, conversations=150):
    rng, rows = random.Random(seed), []
    for conv_id in range(conversations):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "cut off", "", " \n", None, "Why?  ", "é東."])
            rows.append((conv_id, rng.choice([turn, turn, turn + 2, None]), role, text))
    return rows + [(None, 3, "user", "Anyone?"), (None, 4, "assistant", "Me.")]


def frame(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)


def test_repairs_are_the_cheapest(spark):
    rows = random_rows(1)
    found = {row[0]: tuple(row[1:]) for row in repair_report(frame(spark, rows).repartition(5)).collect()}
    assert found == {conv_id: plain_repair([r[1:] for r in rows if r[0] == conv_id]) for conv_id in {r[0] for r in rows}}


def test_long_conversations_spill_and_agree(spark, monkeypatch):
    rows = [(1, turn, "user" if turn % 2 == 0 else "assistant", f"Line {turn}.") for turn in range(3000)]
    rows[1001] = (1, 1001, "user", "Line 1001.")
    report = repair_report(frame(spark, rows)).collect()[0]
    assert (report.cost, report.audit) == (2, "K" * 1001 + "R" + "K" * 1998)
    batches = [conversation_repair.pa.RecordBatch.from_pylist(
        [{"conv_id": 1, "turn": t, "role": r, "text": x, "repeated": False} for _, t, r, x in rows[k : k + 700]]
    ) for k in range(0, 3000, 700)]
    monkeypatch.setattr(conversation_repair, "SPILL_BYTES", 100)
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", 7)
    (spilled,) = conversation_repair.conversations(iter(batches))
    assert (spilled.cost, spilled.audit) == (report.cost, report.audit)
    assert [text for _, _, _, text in spilled.edited()] == [row[3] for row in rows]


def test_edited_messages_alternate(spark):
    rows = random_rows(2)
    report = {row.conv_id: row for row in repair_report(frame(spark, rows)).collect()}
    edited = {}
    for row in edited_messages(frame(spark, rows)).collect():
        edited.setdefault(row.conv_id, []).append(row)
    assert edited.keys() == report.keys()
    for conv_id, messages in edited.items():
        left = [m for m in messages if m.edit != "D"]
        assert "".join(m.edit for m in messages) == report[conv_id].audit
        assert [m.place for m in left] == list(range(1, len(left) + 1))
        assert re.fullmatch("(s?(ua)+)?", "".join(m.role[0] for m in left))


def test_empty_table(spark):
    assert repair_report(frame(spark, [])).count() == 0
    assert edited_messages(frame(spark, [])).count() == 0
