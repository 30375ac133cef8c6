"""Conversation repair against an exhaustive relaxation of all edits; the turns are made up for the tests."""

import hashlib
import random

import pytest

from shelfscope.llm import turn_repair

ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}


def exhaustive(turns):
    """Relaxes the best remaining edits of every place until nothing changes."""
    size, best = len(turns), {}
    changed = True
    while changed:
        changed = False
        for at in range(size, -1, -1):
            for last in ALLOWED:
                options = [(0, "")] if at == size and last in ("", "a") else []
                turn = "a" if last == "u" else "u"
                steps = [("I", 2, at, turn)]
                if at < size:
                    initial, fault = turns[at]
                    steps.append(("D", 3, at + 1, last))
                    if fault not in ("blank", "duplicate"):
                        more = fault == "truncated"
                        steps.append(("R", 2 + more, at + 1, turn))
                        if initial and initial in ALLOWED[last]:
                            steps.append(("K", 0 + more, at + 1, initial))
                options += [(cost + best[to, new][0], edit + best[to, new][1]) for edit, cost, to, new in steps if (to, new) in best]
                if options and min(options) != best.get((at, last)):
                    best[at, last] = min(options)
                    changed = True
    return best[0, ""]


@pytest.mark.parametrize("block", [1, 2, 5, 512])
def test_repairs_equal_exhaustive_search(block):
    draw = random.Random(block)
    for _ in range(300):
        turns = [(draw.choice("suaua x"), draw.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(draw.randrange(13))]
        *edits, (audit, _, _, cost) = turn_repair.edit_turns(turns, block)
        assert (cost, audit) == exhaustive(turns)
        assert audit == "".join(e[0] for e in edits)


def test_paths_of_a_long_conversation_leave_early():
    turns = (("ua"[i % 2], None) for i in range(100_001))
    *_, (audit, _, _, cost) = turn_repair.edit_turns(turns, 256)
    assert cost == 2 and audit == "K" * 100_001 + "I"


def test_report_with_nulls_copies_and_empty_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."), (1, 5, "user", "And"),
        (2, None, None, None), (None, 1, "user", "Hello."), (None, 2, "assistant", "Yes."),
    ]
    schema = "conv_id long, turn long, role string, text string, number int, conv string"
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], schema)
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repair_report(turns, ids).collect()}
    assert len(found) == 4

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 6, "KKKDD")
    assert one.repaired_sha256 == digest("system:Be kind.\nuser:Why?\nassistant:So.")
    assert (found[2].blank, found[2].audit, found[2].repaired_sha256) == (1, "D", digest(""))
    assert (found[3].cost, found[3].audit, found[3].repaired_sha256) == (0, "", digest(""))
    assert found[None].repaired_sha256 == digest("user:Hello.\nassistant:Yes.")


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(turns, turns).collect() == []
