"""The order of tool calls that use each other's results, against a plain version. All calls are made up for the test."""

from __future__ import annotations

import json
import random

from courtlog.llm.tool_calls import link_tool_calls

MESSAGES = "conversation string, turn long, text string, calls array<struct<id string, name string, arguments string>>, call_id string"


def test_random_graphs_of_uses(spark):
    rng = random.Random(2)
    calls = {}
    for conversation in range(25):
        for turn in range(12):
            name = None if rng.random() < 0.3 else f"k{turn}"
            calls[str(conversation), turn] = (name, sorted({f"k{rng.randrange(14)}" for _ in range(rng.choice([0, 0, 1, 2]))}))
    rows = [(c, turn, "", [(name, "tool", json.dumps([{"$result": u} for u in uses]))], None) for (c, turn), (name, uses) in calls.items()]
    found = {(r.conversation, r.turn): r.place for r in link_tool_calls(spark.createDataFrame(rows, MESSAGES), {"tool": {}}).collect()}

    known = {(c, name): (c, turn) for (c, turn), (name, _) in calls.items() if name}
    uses = {key: [known[key[0], u] for u in used if (key[0], u) in known] for key, (_, used) in calls.items()}
    placed: set = set()
    while new := {key for key in calls if key not in placed and all(u in placed for u in uses[key])}:
        placed |= new
    assert {key for key, place in found.items() if place is not None} == placed != set(calls)
    assert all(found[key] > found[used] for key in placed for used in uses[key])
    assert all(found[key].after == key[1] for key in placed if not uses[key])
