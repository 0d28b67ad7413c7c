"""Conversations as training text that can be read back exactly.

A turn is written as `### role: text</turn>` and a line feed. Every rendered
turn is parsed again and compared with its source; where a role or text holds
something that the grammar reads as its own, that is escaped and the turn
rendered again. A loss mask covers what the model should learn to say.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidelog.llm import common

HEAD, COLON, END = "### ", ": ", "</turn>"
LEARNED_ROLE = "assistant"
PART_CHARS = 1 << 20
# Backslashes and what they stand before: a mark of the grammar, or the end of a role or text.
_IN_ROLE = re.compile(rf"(?<!\\)(\\*)({HEAD}|{COLON}|{END})")
_IN_TEXT = re.compile(rf"(?<!\\)(\\*)({HEAD}|{END})")
_ESCAPED_ROLE = re.compile(rf"(?<!\\)(\\*)({HEAD}|{COLON}|{END}|\Z)")
_ESCAPED_TEXT = re.compile(rf"(?<!\\)(\\*)({HEAD}|{END}|\Z)")

RENDERED = "formatted string, loss_from long, loss_to long"
PARTS = "conv_id string, part long, formatted string, loss array<struct<start:long,end:long>>"
READ_BACK = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class NotConversation(ValueError):
    """A text that the grammar does not allow."""


def escape(text: str, marks: re.Pattern = _ESCAPED_TEXT) -> str:
    """Put a backslash before every mark, and double those that stand there already."""
    return marks.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str, marks: re.Pattern = _ESCAPED_TEXT) -> str:
    return marks.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def _ending(text: str, at: int, marks: re.Pattern, mark: str) -> int:
    """Where the role or text that begins at `at` ends: before the first mark that is not escaped."""
    while found := marks.search(text, at):
        if len(found[1]) % 2 == 0:
            if found[2] != mark:
                break
            return found.start(2)
        at = found.end()
    raise NotConversation(f"no {mark!r} after character {at}")


def parse(formatted: str) -> list[tuple[str, str]]:
    """The role and text of every turn; the grammar allows one reading at most."""
    turns, at = [], 0
    while at < len(formatted):
        if not formatted.startswith(HEAD, at):
            raise NotConversation(f"no turn at character {at}")
        colon = _ending(formatted, at + len(HEAD), _IN_ROLE, COLON)
        end = _ending(formatted, colon + len(COLON), _IN_TEXT, END)
        turns.append((unescape(formatted[at + len(HEAD):colon], _ESCAPED_ROLE), unescape(formatted[colon + len(COLON):end])))
        at = end + len(END) + 1
        if formatted[at - 1:at] != "\n":
            raise NotConversation(f"no line feed at character {at - 1}")
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as text, and from where to where its content goes there."""
    for written in ((role, text), (role, escape(text)), (escape(role, _ESCAPED_ROLE), escape(text))):
        start = len(HEAD) + len(written[0]) + len(COLON)
        formatted = f"{HEAD}{written[0]}{COLON}{written[1]}{END}\n"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, start, start + len(written[1])
        except NotConversation:
            pass
    raise NotConversation(f"a turn of {len(text)} characters does not survive formatting")


def _rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([render(r or "", t or "") for r, t in zip(roles, texts)], columns=["formatted", "loss_from", "loss_to"])


def format_conversations(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as text with a loss mask.

    Turns follow each other by number, nulls first and equal ones in the order
    of role and text; a null role or text counts as empty. Returns conv_id (as
    text), part, formatted, and loss: the spans of assistant texts there, in
    characters. A conversation is one row, or several when it is longer than
    `part_chars`; they are cut between turns, stand in order in one partition,
    and give the whole when joined. Turns are rendered before they are
    brought together, so a long conversation only passes through one task.
    """
    common.python_tasks(turns.sparkSession)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, part, texts, size, loss = None, 0, [], 0, []
        for batch in batches:
            rows = []
            for conv, formatted, start, end, learned in zip(*[batch[c] for c in ("conv_id", "formatted", "loss_from", "loss_to", "learned")]):
                if texts and (conv != now or size >= part_chars):
                    rows.append((now, part, "".join(texts), loss))
                    part, texts, size, loss = part + 1 if conv == now else 0, [], 0, []
                if learned:
                    loss.append({"start": size + start, "end": size + end})
                now, size = conv, size + len(formatted)
                texts.append(formatted)
            yield pd.DataFrame(rows, columns=["conv_id", "part", "formatted", "loss"])
        if texts:
            yield pd.DataFrame([(now, part, "".join(texts), loss)], columns=["conv_id", "part", "formatted", "loss"])

    role = F.coalesce("role", F.lit(""))
    rendered = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", role.alias("role"),
                            F.pandas_udf(_rendered, RENDERED)("role", "text").alias("r")) \
        .select("conv_id", "turn", "role", "r.*", (role == LEARNED_ROLE).alias("learned"))
    return rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted").drop("turn", "role") \
        .mapInPandas(join, PARTS)


def read_back(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations, whose parts stand in order, and digest what they hold.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text and line feed
    of each turn), loss_chars and loss_sha256 (the texts under the loss mask,
    unescaped), and formatted_chars.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, columns = None, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        closed = lambda: (now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5])
        for batch in batches:
            rows = []
            for conv, formatted, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"]):
                if now is None or now[0] != conv:
                    if now:
                        rows.append(closed())
                    now = [conv, 0, sha256(), 0, sha256(), 0]
                for role, text in parse(formatted):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                for span in loss:
                    learned = unescape(formatted[span["start"]:span["end"]])
                    now[3] += len(learned)
                    now[4].update(learned.encode())
                now[5] += len(formatted)
            yield pd.DataFrame(rows, columns=columns)
        if now:
            yield pd.DataFrame([closed()], columns=columns)

    return parts.mapInPandas(digest, READ_BACK).withColumn("conv_id", F.col("conv_id").cast("long"))
