"""The cheapest edits that make a chat well-formed: an optional system turn, then user and assistant in turns.

Turns are kept (0), get another role (1) or are deleted (2), and empty user or assistant turns may be inserted (5).
Blank and repeated turns have to go; a turn cut off in mid-sentence costs 5 if it stays. Of equally cheap edits, those
whose letters D, I, K and R come first in the alphabet are made.

Costs and letters are one integer each: the high digits carry the cost, and the low digits, of a fixed number, hold the
letters from the left with zeros after the last. The smallest integer is then the cheapest edit with the least letters,
and a shortest path from the last turn to the first, over the role expected next, finds it by plain comparison.

A null role or text counts as one blank. Turns are taken by number, nulls first, then by role and text. An empty or null
list gives zeros and no letters. A conversation is worked off as a whole by one task, however long it is, since the
edits of its first turn can depend on its last.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL = {"su", "ua", "au"}
LETTERS = ("", "D", "I", "K", "R")
DIGIT = 3

#: What may follow: from each state, the initial of the next role and the state that it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)

REPAIR = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles array<string>, texts array<string>"


class Repair(NamedTuple):
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    roles: list[str]
    texts: list[str]


def faults(roles: list[str], texts: list[str]) -> list[str]:
    """Each turn's first fault: blank, duplicate or truncated, or an empty string."""
    seen, found = set(), []
    for turn in zip(roles, texts):
        body = turn[1].rstrip(SPACE)
        found.append("blank" if not body else "duplicate" if turn in seen else "" if body.endswith(SENTENCE_ENDS) else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """The cost and the letters of the best edits."""
    width = DIGIT * (2 * len(initials) + 4)
    low, never = (1 << width) - 1, 1 << width + 50

    def edit(letter: str, cost: int, rest: int) -> int:
        """The rest's letters move one place on, behind the new one."""
        return ((rest >> width) + cost << width) + (LETTERS.index(letter) << width - DIGIT) + ((rest & low) >> DIGIT)

    def with_insertions(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min([best[s], *[edit("I", 5, best[to]) for role, to in FOLLOWS[s].items() if role != "s"]]) for s in range(4)]
        return best

    best = with_insertions([0 if s in COMPLETE else never for s in range(4)])
    for initial, fault in zip(reversed(initials), reversed(found)):
        extra = 5 * (fault == "truncated")
        here = []
        for state in range(4):
            options = [edit("D", 2, best[state])]
            if fault not in ("blank", "duplicate"):
                options += [edit("R", 1 + extra, best[to]) for role, to in FOLLOWS[state].items() if role != "s"]
                if initial in FOLLOWS[state]:
                    options.append(edit("K", extra, best[FOLLOWS[state][initial]]))
            here.append(min(options))
        best = with_insertions(here)
    digits = (best[START] >> at & 7 for at in range(width - DIGIT, -1, -DIGIT))
    return best[START] >> width, "".join(LETTERS[d] for d in digits)


def repair_turns(roles: list[str], texts: list[str]) -> Repair:
    """Faults, cost and edits of one conversation, and its turns after them."""
    found, initials = faults(roles, texts), [r[:1] for r in roles]
    cost, audit = cheapest_edits(initials, found)
    rows, kept = iter(zip(roles, texts)), []
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(rows)
        if letter != "D":
            kept.append((role if letter == "K" else None, text))
    # Counted from the end, every odd turn is the assistant's.
    named = [role or ("assistant" if (len(kept) - at) % 2 else "user") for at, (role, _) in enumerate(kept)]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
    return Repair(*counts, illegal, cost, audit, named, [text for _, text in kept])


def in_order(turns: Column) -> Column:
    """An array of (turn, role, text) structs in the order in which it is read."""
    filled = F.transform(turns, lambda t: F.struct(t["turn"].alias("turn"), *[F.coalesce(t[c], F.lit(" ")).alias(c) for c in ("role", "text")]))
    return F.sort_array(F.coalesce(filled, F.array().cast("array<struct<turn: long, role: string, text: string>>")))


def missing_turns(turns: Column) -> Column:
    """How many numbers between the first and the last turn have no turn."""
    numbers = F.array_distinct(F.array_compact(turns["turn"]))
    return F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")


def repair(turns: Column) -> Column:
    """A struct of faults, cost, letters and repaired turns for an array from `in_order`."""

    @F.pandas_udf(REPAIR)
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, texts in batches:
            yield pd.DataFrame([repair_turns(list(r), list(t)) for r, t in zip(roles, texts)], columns=Repair._fields)

    return of(turns["role"], turns["text"])
