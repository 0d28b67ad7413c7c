"""Repair of broken conversations at least cost, with an audit of every edit.

A conversation should be an optional system turn and then user and assistant
turns in pairs. Rows are kept (K), given another role (R) or deleted (D), and
missing turns inserted (I). What the rest of a conversation costs from each
state that it can be in is found from its end to its beginning (Viterbi's
recursion). A long conversation is cut into chunks that start at once, each
from every cost vector that can follow it. After some rows these vectors
differ only by constants, so the chunk no longer depends on what follows; where
they still do, fix-up passes join chunks with their successors until they
don't. The stitched costs then lead one pass in reading order to the cheapest
edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidelog.llm import common

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_AFTER_ROLE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_INSERTED = (2, 2, 3, 2)  # the state after the turn that has to follow
_ROLES = (None, None, "user", "assistant")  # the turn that leads to a state
_AT_END = (0, 10, 5, 0)  # cost of inserting what is still missing
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Kinds of rows: the initial of the role, and whether the row must go or lacks its end.
GONE = "-"
KINDS = [GONE, *[initial + end for initial in "sua?" for end in (".", "~")]]

_WHITE = " \t\n\x0b\f\r"
KEY = ["turn", "role", "head", "digest"]
_KEYS = "turn long, role string, head string, digest binary"
REPAIRED = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string")


def _edits(kind: str, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """Ways to deal with a row in a state: cost with all that follows, initial, next state."""
    found = [(DELETE + after[state], "D", state)]
    if kind != GONE:
        extra = TRUNCATED if kind[1] == "~" else 0
        if (kept := _AFTER_ROLE.get((state, kind[0]))) is not None:
            found.append((extra + after[kept], "K", kept))
        found.append((REROLE + extra + after[_INSERTED[state]], "R", _INSERTED[state]))
    return found


def _before(kind: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a row, given those after it."""
    costs = [min(_edits(kind, after, s))[0] for s in range(4)]
    for _ in range(2):  # at most two turns are worth inserting
        costs = [min(c, INSERT + costs[_INSERTED[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


@cache
def cost_vectors() -> tuple[list[tuple[int, ...]], list[list[int]]]:
    """All cost vectors that can occur, less a constant each, and for each kind of row the vector before each.

    The first is that of a conversation's end.
    """
    vectors, steps = [_AT_END], []
    for vector in vectors:
        step = []
        for kind in KINDS:
            costs = _before(kind, vector)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in vectors:
                vectors.append(costs)
            step.append(vectors.index(costs))
        steps.append(step)
    return vectors, [list(column) for column in zip(*steps)]


@cache
def least_edits(kind: int, after: int, state: int) -> tuple[str, int, int]:
    """The cheapest edits up to and with a row, of equals the first by initials; also their cost and the next state."""
    vector, initials, cost = cost_vectors()[0][after], "", 0
    costs = _before(KINDS[kind], vector)
    while True:
        best = [e for e in _edits(KINDS[kind], vector, state) if e[0] == costs[state]]
        if INSERT + costs[_INSERTED[state]] == costs[state]:
            best.append((costs[state], "I", _INSERTED[state]))
        total, initial, following = min(best, key=lambda e: e[1])
        initials += initial
        if initial != "I":
            return initials, cost + total - vector[following], following
        cost, state = cost + INSERT, following


def _described(turns: DataFrame) -> DataFrame:
    """Each row with what orders and identifies it, and whether its text is blank or cut off."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    end = F.right(F.rtrim(text, F.lit(_WHITE)), F.lit(1))
    return turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.substring(text, 1, 32).alias("head"), F.unhex(F.sha2(text, 256)).alias("digest"),
                        (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut_off"), text.alias("text"))


def _faults(rows: DataFrame, per_range: int) -> DataFrame:
    """Number the rows of each conversation and find their first fault and kind."""
    placed = common.materialise(common.numbered(rows, ["conv_id"], KEY, "turn-ranges", per_range), "placed-turns")
    # The first rows with a text have a place each; so many equal rows never meet in one task.
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("_place")) \
        .select(F.col("conv_id").alias("_conv"), "_place", F.lit(True).alias("_first"))
    found = placed.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("_first").isNull(), "duplicate").when(F.col("cut_off"), "truncated")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    kind = F.when(fault.isin("blank", "duplicate"), GONE).otherwise(F.concat(initial, F.when(fault == "truncated", "~").otherwise(".")))
    number = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
    return common.materialise(found.select("conv_id", *KEY, "range", "place", "of", fault.alias("fault"), number.alias("kind")), "turn-faults")


def _following_vectors(rows: DataFrame) -> DataFrame:
    """For every chunk of a conversation that goes on in the next, the cost vector at its end.

    `outcome` says which vector stands before a chunk for each that may follow
    it; a chunk is settled once all are the same.
    """
    def outcomes(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("place", ascending=False)
        vectors, before = cost_vectors()
        last = chunk["place"].iat[0] + 1 == chunk["of"].iat[0]
        follows = [0] * len(vectors) if last else list(range(len(vectors)))
        for kind in chunk["kind"]:
            step = before[kind]
            if len(set(follows)) == 1:
                follows = [step[follows[0]]] * len(vectors)
            else:
                follows = [step[v] for v in follows]
        return pd.DataFrame({"conv_id": chunk["conv_id"].iloc[:1], "range": chunk["range"].iloc[0], "outcome": [follows]})

    split = rows.groupBy("conv_id").agg(F.countDistinct("range").alias("n")).where("n > 1").select("conv_id")
    long_ones = rows.join(split, "conv_id", "left_semi").select("conv_id", "range", "place", "of", "kind")
    chunks = long_ones.groupBy("conv_id", "range").applyInPandas(outcomes, "conv_id string, range int, outcome array<int>") \
        .withColumn("next", F.col("range") + 1)
    settled = F.size(F.array_distinct("outcome")) == 1
    chunks = common.materialise(chunks, "chunk-costs")
    while not chunks.where(~settled).isEmpty():
        after = chunks.select("conv_id", F.col("range").alias("next"), F.col("outcome").alias("_after"), F.col("next").alias("_next"))
        joined = F.transform("_after", lambda v: F.element_at("outcome", v + 1))
        chunks = common.materialise(chunks.join(after, ["conv_id", "next"], "left").select(
            "conv_id", "range", F.when(settled, F.col("outcome")).otherwise(joined).alias("outcome"),
            F.when(settled, F.col("next")).otherwise(F.col("_next")).alias("next")), "chunk-costs")
    return chunks.select("conv_id", (F.col("range") - 1).alias("range"), F.element_at("outcome", 1).alias("follows"))


def _with_costs(rows: DataFrame) -> DataFrame:
    """Add to every row the number of the cost vector after it (`after`)."""
    def walk(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(["conv_id", "place"], ascending=False, na_position="first")
        before, after, now, vector = cost_vectors()[1], [], None, 0
        for conv, place, of, kind, follows in zip(*[chunk[c] for c in ("conv_id", "place", "of", "kind", "follows")]):
            if place + 1 == of:
                vector = 0
            elif conv != now:
                vector = int(follows)
            now = conv
            after.append(vector)
            vector = before[kind][vector]
        return chunk.assign(after=after)[["conv_id", *KEY, "place", "fault", "kind", "after"]]

    follows = _following_vectors(rows)
    return rows.join(follows, ["conv_id", "range"], "left").groupBy("range") \
        .applyInPandas(walk, f"conv_id string, {_KEYS}, place long, fault string, kind int, after int")


class _Repair:
    """One conversation, row by row."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.state, self.cost, self.audit, self.lines, self.digest = conv_id, 0, 0, [], 0, sha256()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = self.before = None
        self.turns = self.illegal = 0

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def insert(self) -> None:
        self.state = _INSERTED[self.state]
        self.write(_ROLES[self.state], "")

    def add(self, turn: int | None, role: str, text: str, fault: str | None, kind: int, after: int) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn, self.turns = turn if self.turns == 0 else self.first_turn, turn, self.turns + 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        if fault:
            self.faults[fault] += 1
        initials, cost, state = least_edits(kind, after, self.state)
        for _ in initials[1:]:
            self.insert()
        if initials[-1] != "D":
            self.write(role if initials[-1] == "K" else _ROLES[state], text)
        self.state, self.cost = state, self.cost + cost
        self.audit.append(initials)

    def result(self) -> tuple:
        missing = _AT_END[self.state] // INSERT
        for _ in range(missing):
            self.insert()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost + INSERT * missing, "".join(self.audit) + "I" * missing,
                self.digest.hexdigest())


def _trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    now, text, columns = None, "", [c.split()[0] for c in REPAIRED.split(", ")]
    for batch in batches:
        done = []
        for conv, turn, role, own_text, fault, kind, after in zip(*[batch[c] for c in ("conv_id", "turn", "role", "text", "fault", "kind", "after")]):
            if kind < 0:  # a text stands before the decisions on its rows
                text = own_text
                continue
            if now is None or now.conv_id != conv:
                if now:
                    done.append(now.result())
                now = _Repair(conv)
            now.add(None if turn is None else int(turn), role, text, fault, kind, after)
        yield pd.DataFrame(done, columns=columns)
    if now:
        yield pd.DataFrame([now.result()], columns=columns)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, per_range: int = common.RANGE_ROWS) -> DataFrame:
    """Repair the structure of conversations (conv_id, turn, role, text).

    Rows follow each other by turn, nulls first and equal ones in the order of
    role and text; a null role or text counts as one space. Blank rows and
    those whose role and text were seen before are deleted; a row that doesn't
    end in `.`, `!` or `?` costs extra unless it is deleted. Returns for each
    conversation its missing turn numbers (gaps), rows by first fault, illegal
    neighbours, the cost and initials of the cheapest edits, and a digest of
    the repaired turns. `conversations` may name further conv_ids, which have
    no rows left; they get zeros and no edits.
    """
    common.python_tasks(turns.sparkSession)
    described = _described(turns)
    rows = _with_costs(_faults(common.materialise(described.drop("text"), "turns"), per_range))
    texts = described.select("conv_id", *KEY, "text", F.lit(-1).alias("place"), F.lit(-1).alias("kind"), F.lit(0).alias("after"))
    merged = rows.unionByName(texts, allowMissingColumns=True).repartition("conv_id") \
        .sortWithinPartitions("conv_id", *KEY, "place") \
        .select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "text", "fault", "kind", "after")
    found = merged.mapInPandas(_trace, REPAIRED).withColumn("conv_id", F.col("conv_id").cast("long"))
    if conversations is None:
        return found
    named = conversations.select(F.col("conv_id").alias("_conv")).distinct()
    nothing = {"audit": "", "repaired_sha256": sha256().hexdigest()}
    return named.join(found, F.col("_conv").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_conv").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns[1:]])
