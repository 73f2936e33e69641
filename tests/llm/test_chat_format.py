"""Formatted conversations come back whole, on made-up turns full of control strings."""

import random

from logtrail.llm.chat_format import format_conversations, read_back

PIECES = ["<s", "</s", ">", "<s>", "</s>", "[INST]", "[/INST", "]", "\\", "\n", "\\n", "\\>", "é", "😀", "user", " ", "\r"]


def test_round_trip(spark):
    pick = random.Random(8)

    def made_up() -> str:
        return "".join(pick.choices(PIECES, k=pick.randrange(6)))

    rows = [(c, t, pick.choice(["assistant", "user", made_up()]), made_up()) for c in range(150) for t in range(pick.randrange(1, 7))]
    rows += [(200, 0, None, None), (200, None, "assistant", "<s"), (200, 1, "assistant", "\\> x"), (None, 0, "assistant", "long é " * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv_id, r in got.items():
        want = sorted((row[1:] for row in rows if row[0] == conv_id), key=lambda t: (t[0] is not None, t[0]))
        assert [tuple(t) for t in r.turns] == [(role or "", text or "") for _, role, text in want]
        assert r.learnt == [text for _, role, text in want if role == "assistant"]
    assert format_conversations(turns.limit(0)).count() == 0
