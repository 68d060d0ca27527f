"""Repair of conversations against a plain search. All turns are made up."""

import hashlib
import heapq
import random
import re

from gondola.llm import conversations
from gondola.llm.conversations import cheapest_edits


def plain_edits(turns):
    """(cost, edits): the cheapest, then alphabetically first, way by uniform cost."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, edits, place, roles = heapq.heappop(heap)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles) or (place, roles) in seen:
            continue
        seen.add((place, roles))
        for role in "ua":
            if len(roles) < 2 * len(turns) + 2:
                heapq.heappush(heap, (cost + 2, edits + "I", place, roles + role))
        if place < len(turns):
            turn = turns[place]
            heapq.heappush(heap, (cost + 3, edits + "D", place + 1, roles))
            if turn != "x":
                more = turn.isupper()
                heapq.heappush(heap, (cost + more, edits + "K", place + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + more, edits + "R", place + 1, roles + role))


def test_edits_equal_a_plain_search(monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(conversations, "SPAN", 3)
    for _ in range(400):
        turns = "".join(rng.choices("suaoxSUAO", [2, 6, 6, 1, 2, 1, 2, 2, 1], k=rng.randint(0, 7)))
        cost, audit, edits = cheapest_edits(turns)
        assert (cost, audit) == plain_edits(turns), turns
        assert [e[0] for e in edits] == list(audit)


def test_long_conversations_take_no_longer_per_turn():
    rng = random.Random(6)
    turns = "".join(rng.choices("suaoxUA", k=20_000))
    cost, audit, _ = cheapest_edits(turns)
    assert len(audit) - audit.count("I") == len(turns) and 0 < cost < 3 * len(turns)


def test_report_of_odd_turns(spark):
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."),
        (2, None, "system", "Be kind."), (2, 3, "user", "Why"), (2, 3, "user", "Why"), (2, 7, None, "\t\n "), (2, 9, "tool", None),
        (3, None, None, None),
        (None, 1, "assistant", "Yes! \n"),
    ]
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame(rows, schema).selectExpr("*", "1 AS place", "'x' AS step")
    listed = spark.createDataFrame([(i, 0, "", "") for i in (1, 2, 2, 3, 4, None)], schema)
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_report(turns, listed).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello.", "assistant:Hi.")),
        2: (4, 2, 1, 1, 3, 12, "KKDDDI", sha("system:Be kind.", "user:Why", "assistant:")),
        3: (0, 1, 0, 0, 0, 3, "D", sha()),
        4: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:Yes! \n")),
    }


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.repair_report(none, none).collect() == []
