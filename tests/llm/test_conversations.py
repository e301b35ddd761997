"""Repaired conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

from marketlens.llm import conversations
from marketlens.llm.conversations import Repair, Turn, conversation_report, repair_conversations


def cheapest(turns):
    """Cost and initials of the best edits: the first way, by cost and initials, to a sound conversation."""
    ways, seen = [(0, "", 0, "")], {}
    while True:
        cost, edits, n, roles = heapq.heappop(ways)
        if n == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = n, roles if roles in ("", "s") else roles[-1]
        seen[state] = seen.get(state, 0) + 1
        if seen[state] > 40:
            continue
        goes_on = lambda role: re.fullmatch("s?(ua)*u?", roles + role)
        steps = [(3, "I", 0, role) for role in "ua" if goes_on(role)]
        if n < len(turns):
            turn = turns[n]
            steps.append((4, "D", 1, ""))
            if not turn.must_go:
                more = 3 if turn.truncated else 0
                steps += [(more, "K", 1, turn.role[0])] if goes_on(turn.role[0]) else []
                steps += [(3 + more, "R", 1, role) for role in "ua" if goes_on(role)]
        for price, edit, read, role in steps:
            heapq.heappush(ways, (cost + price, edits + edit, n + read, roles + role))


def repaired(turns):
    repair = Repair()
    edits = [edit for turn in turns for edit in repair.add(turn)]
    return repair, [*edits, *repair.finish()]


def test_the_cheapest_edits(monkeypatch):
    rng = random.Random(1)
    roles = ["user", "assistant", "system", "user", "assistant", " "]
    for least_open in (1, 16):
        monkeypatch.setattr(conversations, "_MIN_OPEN", least_open)
        for _ in range(1500):
            turns = []
            for n in range(rng.randrange(9)):
                must_go = rng.random() < 0.15
                turns.append(Turn(rng.choice(roles), str(n), must_go, not must_go and rng.random() < 0.25))
            repair, edits = repaired(turns)
            assert (repair.cost, "".join(edit[0] for edit in edits)) == cheapest(turns)


def test_edits_are_final_long_before_the_end():
    rng, repair, n_final = random.Random(2), Repair(), 0
    for n in range(5000):
        turn = Turn(rng.choice(["user", "assistant"]), str(n), rng.random() < 0.1, False)
        n_final += len(list(repair.add(turn)))
        assert n + 1 - n_final < 200


def test_report_and_repaired_turns(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 3, "user", "So"), (1, None, "user", "Hi."),
            (2, 5, "assistant", "a."), (2, 5, "assistant", "a."), (2, 6, None, None), (None, 1, "system", "s."),
            (3, 0, "user", "q?"), (3, 1, "user", "r!")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, key int")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: tuple(r)[1:] for r in conversation_report(turns.repartition(4)).collect()}
    assert found == {
        1: (1, 0, 1, 1, 1, 8, "KDKD", sha("user:Hi.\nassistant:Hello.")),
        2: (0, 1, 1, 0, 2, 11, "IKDD", sha("user:\nassistant:a.")),
        3: (0, 0, 0, 0, 1, 3, "KR", sha("user:q?\nassistant:r!")),
        None: (0, 0, 0, 0, 0, 4, "D", sha("")),
    }
    rows = repair_conversations(turns).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Hello."), (2, 0, "I", "user", ""),
        (2, 1, "K", "assistant", "a."), (3, 0, "K", "user", "q?"), (3, 1, "R", "assistant", "r!")]
    assert conversation_report(turns.limit(0)).isEmpty() and repair_conversations(turns.limit(0)).isEmpty()
