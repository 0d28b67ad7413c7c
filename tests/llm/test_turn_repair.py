"""Repairs against a search over all edits. The broken conversations are made up."""

import random
from hashlib import sha256

import pytest

from tidelog.llm.turn_repair import cost_vectors, repair_conversations

NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def _with_inserts(best):
    for _ in range(3):
        for state, (cost, audit, lines) in list(best.items()):
            role, after = NEXT[state]
            best[after] = min(best.get(after, (999,)), (cost + 5, audit + "I", (*lines, f"{role}:")))
    return best


def _cheapest(rows):
    """Faults, and cost, audit and repaired lines of the first of the cheapest repairs of (role, text) rows."""
    seen, faults, best = set(), [], _with_inserts({0: (0, "", ())})
    for role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        found = {}
        for state, (cost, audit, lines) in best.items():
            options = [(state, (cost + 2, audit + "D", lines))]
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                if after := KEPT.get((state, role[:1])):
                    options.append((after, (cost + extra, audit + "K", (*lines, f"{role}:{text}"))))
                other, after = NEXT[state]
                options.append((after, (cost + extra + 1, audit + "R", (*lines, f"{other}:{text}"))))
            for after, option in options:
                found[after] = min(found.get(after, (999,)), option)
        best = _with_inserts(found)
    return faults, min(best[s] for s in (0, 3) if s in best)


def _conversations():
    rng = random.Random(7)
    texts = ["Yes.", "No!", "cut", "", " \t", "Why? ", None, "Long. " * 5000]
    found = {i: [(rng.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]), rng.choice([*texts, f"{i}-{j}."]))
                 for j in range(rng.randint(1, 9))] for i in range(60)}
    found[100] = [(("user", "assistant")[j % 2], f"Turn {j}.") for j in range(301)]  # costs never settle inside a chunk
    found[101] = [("tool", f"Turn {j}.") for j in range(200)]
    found[102] = [("user", "The same.")] * 150
    return found


@pytest.mark.parametrize("per_range", [20, 50_000])
def test_least_audit_of_the_cheapest_repair(spark, per_range):
    conversations = _conversations()
    rows = [(conv, None if j == 0 and conv % 5 == 0 else 2 * j, role, text, "x", 1) for conv, turns in conversations.items()
            for j, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string, place int")
    named = spark.createDataFrame([(c,) for c in [*conversations, 999]], "conv_id long")
    got = {r["conv_id"]: r for r in repair_conversations(turns, named, per_range).collect()}
    assert got.keys() == {*conversations, 999}
    assert tuple(got[999])[1:] == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    for conv, own in conversations.items():
        own = [(" " if r is None else r, " " if t is None else t) for r, t in own]
        faults, (cost, audit, lines) = _cheapest(own)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        numbered = len(own) - (conv % 5 == 0)
        assert tuple(got[conv]) == (conv, max(0, numbered - 1), *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                                    illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_costs_stay_few_and_no_rows_give_no_conversations(spark):
    assert len(cost_vectors()[0]) < 50
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
