"""Conversation repair against brute force; all turns are made up for the tests."""

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from lakeworks.llm import conversations
from lakeworks.llm.conversations import Costs, conversation_repairs, crossings, forward, turn_step


def brute_repair(turns, costs):
    """Cheapest cost, least edits and repaired lines, by trying every edit at every turn."""
    seen, faults, kinds = set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), []
    for role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        kind = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        kinds.append(kind)
        if kind:
            faults[kind] += 1

    moves = {(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)}

    @cache
    def best(i, state, room):
        """``state``: 0 nothing read, 1 system, 2 user, 3 assistant; ``room``: turns that may still be inserted here."""
        found = [(0, "", ())] if i == len(turns) and state in (0, 3) else []

        def add(cost, letter, line, after, at, left=2):
            if after == state and letter == "D" or (state, after) in moves:
                if rest := best(at, after, left):
                    found.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if room:
            add(costs.insert, "I", (("user", ""),), 2, i, room - 1)
            add(costs.insert, "I", (("assistant", ""),), 3, i, room - 1)
        if i < len(turns):
            role, text = turns[i]
            add(costs.delete, "D", (), state, i + 1)
            if kinds[i] not in ("blank", "duplicate"):
                late = costs.truncated * (kinds[i] == "truncated")
                add(late, "K", ((role, text),), {"s": 1, "u": 2, "a": 3}.get(role[:1]), i + 1)
                add(costs.rerole + late, "R", (("user", text),), 2, i + 1)
                add(costs.rerole + late, "R", (("assistant", text),), 3, i + 1)
        return min(found, default=None)

    cost, audit, lines = best(0, 0, 2)
    bad = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    digest = sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return (*faults.values(), bad, cost, audit, digest)


def invented_turns(rng, length):
    texts = ["Yes.", "No!", "Why?", "cut o", " ", "", "Hm. \n"]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(texts) if rng.random() < 0.5 else f"{i}.")
            for i in range(length)]


@pytest.mark.parametrize("costs, bits", [(Costs(), 12), (Costs(), 1), (Costs(rerole=3, delete=4, insert=1, truncated=2), 12),
                                         (Costs(rerole=2, delete=2, insert=2, truncated=1), 2)])
def test_repairs_equal_brute_force(spark, monkeypatch, costs, bits):
    monkeypatch.setattr(conversations, "PART_BITS", bits)
    rng = random.Random(bits)
    talks = {c: invented_turns(rng, rng.randint(1, 9)) for c in range(60)}
    rows = [(c, 2 * i, r, t, "x") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repairs(turns, costs).collect()}
    assert got == {c: (len(talk) - 1, *brute_repair(talk, costs)) for c, talk in talks.items()}


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 5, "assistant", "Ho."), (1, 5, "assistant", "Ho."),
            (2, None, "system", "Be kind."), (None, 1, "user", "Lost."), (3, 7, "user", "x" * 100_000 + ". " * 9), (3, 9, "assistant", "Ok.")]
    got = {r["conv_id"]: tuple(r)[1:8] for r in conversation_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: (0, 1, 2, 0, 3, 6, "DKDKD"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (1, 0, 0, 0, 0, 0, "KK")}
    assert conversation_repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_meeting_in_the_middle_costs_what_one_pass_does():
    rng = random.Random(6)
    steps = [turn_step(s, Costs()) for s in [*rng.choices("suaxSUAX-", k=3_000), "."]]
    states = [0, *crossings(steps, 0, 4), 4]
    assert sum(step[a][b][0] for step, a, b in zip(steps, states, states[1:], strict=False)) == forward(steps, [0])[0, 4][0]
