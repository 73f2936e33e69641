"""Structure repair against a search through all edits, on made-up conversations."""

import heapq
import random

from logtrail.llm.structure_repair import EditHistory, Turn, apply_edits, cheapest_edits, repair_conversations, with_faults

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def searched(turns: list[Turn]) -> tuple[int, str]:
    """The cheapest edits by uniform-cost search, and of those the least string."""
    heap, found = [(0, "", 0, "")], []
    while heap and (not found or heap[0][0] == found[0][0]):
        cost, edits, row, last = heapq.heappop(heap)
        if row == len(turns) and last in ("", "a"):
            found.append((cost, edits))
        if len(edits) - row < 4:
            heapq.heappush(heap, (cost + 3, edits + "I", row, FOLLOWS[last]))
        if row == len(turns):
            continue
        heapq.heappush(heap, (cost + 4, edits + "D", row + 1, last))
        turn, extra = turns[row], 3 * (turns[row].fault == "truncated")
        if turn.fault not in ("blank", "duplicate"):
            if turn.role[:1] == FOLLOWS[last] or (turn.role[:1] == "s" and last == ""):
                heapq.heappush(heap, (cost + extra, edits + "K", row + 1, turn.role[:1]))
            heapq.heappush(heap, (cost + 3 + extra, edits + "R", row + 1, FOLLOWS[last]))
    return min(found)


def test_edits_are_the_cheapest_and_least():
    """Also with hashes so short that unequal sequences often share one."""
    pick = random.Random(3)
    for _ in range(400):
        faults = ["", "", "", "blank", "duplicate", "truncated"]
        turns = [Turn(pick.choice(["user", "assistant", "system", "tool", ""]), "x", pick.choice(faults)) for _ in range(pick.randrange(6))]
        want = searched(turns)
        for modulus in ((1 << 61) - 1, 5, 2):
            assert cheapest_edits(turns, EditHistory(modulus)) == want, turns


def test_long_conversations_take_linear_time():
    """Every turn here has several cheapest edits, which are compared with each other."""
    turns = [Turn("user", "x", "")] * 20_000
    cost, audit = cheapest_edits(turns)
    assert cost == 30_000 and len(audit) == 20_000
    repaired = apply_edits(turns, audit)
    assert [role for role, _ in repaired] == ["user", "assistant"] * (len(repaired) // 2)


def test_first_fault_counts():
    rows = [("user", " \n"), ("user", "Hi"), ("user", "Hi"), ("assistant", "Hi"), ("assistant", "Yes. \t"), ("assistant", "Yes. \t")]
    assert [t.fault for t in with_faults(rows)] == ["blank", "truncated", "duplicate", "truncated", "", "duplicate"]


def test_conversations_are_repaired(spark):
    rows = [
        (1, 3, "assistant", "Fine."), (1, 0, "system", "Be kind."), (1, 1, "user", "How are you?"), (1, 1, "user", "How are you?"),
        (2, 5, "assistant", "Hello."), (2, None, "user", None),
        (3, None, None, None), (None, 0, "user", "Anyone?"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'extra' as audit")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert tuple(got[1])[1:8] == (1, 0, 1, 0, 1, 4, "KKDK")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "How are you?"), ("assistant", "Fine.")]
    # A deleted blank turn and an inserted one; reroling "Hello." would leave it without an answer.
    assert tuple(got[2])[1:8] == (0, 1, 0, 0, 0, 7, "DIK")
    assert (got[3].cost, got[3].audit, got[3].repaired) == (4, "D", [])
    assert [tuple(t) for t in got[None].repaired] == [("user", "Anyone?"), ("assistant", "")]
    dropped = {r.conv_id: r.audit for r in repair_conversations(turns, turns.conv_id != 3).collect()}
    assert dropped == {1: "KKDK", 2: "DIK", 3: "", None: ""}
    assert repair_conversations(turns.limit(0)).count() == 0
