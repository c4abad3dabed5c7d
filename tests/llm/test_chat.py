"""Round trips through the chat template; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from mapframes.llm.chat import conversation_digests, format_turns, read_turn


def test_round_trip(spark):
    rng = random.Random(9)
    pieces = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|im_end|>", "<", "|", "\\", "\\n", "\n", "é𝄞", "words ", "<\\\\|"]
    rows = [(i // 5, i % 5, rng.choice(["user", "assistant", "system", None, "a\n<|b\\"]), "".join(rng.choices(pieces, k=rng.randint(0, 12))))
            for i in range(300)] + [(70, 0, "assistant", None), (None, 1, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as loss_start")
    formatted = format_turns(table.repartition(3))
    got = {(r.conv_id, r.turn): r for r in formatted.collect()}
    for c, t, role, text in rows:
        r = got[c, t]
        assert read_turn(r.formatted) == (role or "", text or "")
        assert r.formatted.count("<|im_start|>") == r.formatted.count("<|im_end|>") == 1
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert len(digests) == 62
    for c, r in digests.items():
        turns = sorted((t, role or "", text or "") for i, t, role, text in rows if i == c)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert r.formatted_chars == sum(len(got[c, t].formatted) for t, _, _ in turns)
    assert conversation_digests(format_turns(table.limit(0))).count() == 0
