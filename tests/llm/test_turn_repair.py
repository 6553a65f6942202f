"""Repaired conversations against all possible edits of short ones. All chat turns here are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from tidemark.llm import queries, turn_repair

GAPS = ("", "u", "a", "ua", "au")
NAMES = {"u": "user", "a": "assistant"}


def all_edits(roles, texts):
    """The least (cost, letters) over every combination of edits, and the turns that it leaves."""
    found, seen = [], set()
    for role, text in zip(roles, texts):
        body = text.strip(" \t\n\v\f\r")
        found.append("gone" if not body or (role, text) in seen else "" if body[-1] in ".!?" else "cut")
        seen.add((role, text))
    options = []
    for role, text, fault in zip(roles, texts, found):
        extra = 5 if fault == "cut" else 0
        stay = [("K", extra, [(role, text)]), *[("R", 1 + extra, [(n, text)]) for n in NAMES.values()]]
        options.append([("D", 2, []), *([] if fault == "gone" else stay)])
    gaps = [[("I" * len(g), 5 * len(g), [(NAMES[c], "") for c in g]) for g in GAPS]] * (len(roles) + 1)
    steps = [gaps[0], *itertools.chain.from_iterable(zip(options, gaps[1:]))]
    best = None
    for edits in itertools.product(*steps):
        turns = [t for e in edits for t in e[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in turns)):
            best = min(best or (999,), (sum(e[1] for e in edits), "".join(e[0] for e in edits), turns))
    return best


def test_equals_all_edits():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randrange(4)
        roles = [rng.choice(["system", "user", "assistant", "tool", " "]) for _ in range(n)]
        texts = [rng.choice(["Yes.", "Why?\n", "and then", "", " \t"]) for _ in range(n)]
        made = turn_repair.repair_turns(roles, texts)
        assert (made.cost, made.audit, list(zip(made.roles, made.texts))) == all_edits(roles, texts)


def test_long_conversation():
    roles = ["system"] + ["user", "assistant"] * 400
    texts = [f"Turn {i}." for i in range(801)]
    assert turn_repair.repair_turns(roles, texts)[:6] == (0, 0, 0, 0, 0, "K" * 801)
    assert turn_repair.repair_turns(roles[1:-1], texts[1:-1])[4:6] == (2, "K" * 798 + "D")


def test_columns_nulls_and_empty_conversations(frame):
    turns = [(2, "user", "Hello?"), (None, "system", "Be brief."), (5, "assistant", "Hi."), (2, "user", "Hello?"), (6, None, None)]
    rows = [(1, turns, "x"), (2, [], None), (3, None, None)]
    schema = "conv_id long, turns array<struct<turn: long, role: string, text: string>>, audit string"
    found = {r.conv_id: r for r in queries.repaired_conversations(frame(rows, schema)).collect()}
    digest = hashlib.sha256("system:Be brief.\nuser:Hello?\nassistant:Hi.".encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 1, 1, 0, 2, 4, "KKDKD", digest)
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[2])[1:] == tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert queries.repaired_conversations(frame([], schema)).count() == 0
