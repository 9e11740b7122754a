"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from paystream.llm import conversations
from paystream.llm.conversations import Repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"


def cheapest(turns):
    """The least cost, and of its edits the first in order, by trying all edits. ``turns`` has roles and faults."""
    paths = [(0, "", "")]
    for role, fault in [*turns, (None, None)]:
        more = []
        for cost, audit, roles in paths:
            for added in ("", "u", "a", "ua", "au"):
                more.append((cost + 5 * len(added), audit + "I" * len(added), roles + added))
        paths = []
        for cost, audit, roles in more:
            if role is None:
                if re.fullmatch("(s?(ua)+)?", roles):
                    paths.append((cost, audit, roles))
                continue
            paths.append((cost + 2, audit + "D", roles))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                paths.append((cost + extra, audit + "K", roles + role[:1]))
                paths += [(cost + extra + 1, audit + "R", roles + r) for r in "ua"]
        # Only roles that can still become right are followed.
        paths = [p for p in paths if re.fullmatch("(s?(ua)*u?)?", p[2])]
    return min(paths)[:2]


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_edits(seed):
    rng = random.Random(seed)
    turns = [(rng.choice(["user", "assistant", "system", "user", "assistant", " "]), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
             for _ in range(rng.randrange(1, 6))]
    repair = Repair()
    edits = [e for role, fault in turns for e in repair.turn(role, "text", fault)] + repair.end()
    assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == cheapest(turns)
    assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits if e.kind != "D"))


@pytest.mark.parametrize("pattern,fault", [
    (["user", "assistant"], None), (["user", "assistant"], "truncated"), (["system"], "blank"), (["user"], "truncated"), ([" "], "blank")])
def test_long_conversations_keep_few_edits_open(pattern, fault):
    repair, most, given = Repair(), 0, 0
    for k in range(3000):
        given += sum(e.kind != "I" for e in repair.turn(pattern[k % len(pattern)], "text", fault))
        most = max(most, k + 1 - given)
    assert most <= 20


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there!"), (1, 2, "assistant", "Yes?"),
    (2, 5, "user", "Hello."), (2, 5, "user", "Hello."), (2, 9, "assistant", "cut of"), (2, None, "user", None), (2, 10, "assistant", "Good."),
    (3, 1, None, "No role."), (3, 2, "assistant", " \n"), (4, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
]


def test_report(spark):
    turns = spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA)
    known = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair_report(turns, known).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    assert (got[1].audit, got[1].cost, got[1].illegal, got[1].gaps) == ("KKK", 0, 0, 0)
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hello there!\nassistant:Yes?").hexdigest()
    # In order: a blank turn without a number, the greeting twice, a truncated answer and a whole one.
    assert tuple(got[2])[1:8] == (3, 1, 1, 1, 3, 6, "DKDDK")
    assert (got[4].blank, got[4].audit, got[4].gaps) == (1, "D", 0)
    assert tuple(got[5])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got[None].audit == "KK"
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_edits_and_report_agree(spark):
    turns = spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA)
    edits = sorted(conversations.repaired_turns(turns).collect(), key=lambda r: (r.conv_id or 0, r.place))
    report = {r.conv_id or 0: r for r in conversations.repair_report(turns).collect()}
    for conv, rows in groupby(edits, lambda r: r.conv_id or 0):
        rows = list(rows)
        lines = "\n".join(f"{r.role}:{r.text}" for r in rows if r.edit != "D")
        assert report[conv].audit == "".join(r.edit for r in rows) and report[conv].cost == sum(r.cost for r in rows)
        assert report[conv].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert len(report) == 5
