"""Secrets in texts: credential patterns, and values that resist guessing.

Three base patterns find assigned credentials, access keys and long hex runs.
Beyond those, any value written after a credential word is priced: a dynamic
program finds the cheapest way to guess it as a chain of common words, dates,
repeats, keyboard walks and brute-forced characters. Values that stay costly
are reported as well. Which words are common is counted over the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log10

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelog.llm import common

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
# Whole runs are matched, so asking for their least length here equals dropping short matches.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGNED_LENGTH = 8
# Credential words of every sort, then a value: all up to the closing quote on the line, or visible characters.
_CONTEXT = (r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)"""
            r"""["']?[\x20\t]*[:=][\x20\t]*(?:"([^"\r\n]+)"|'([^'\r\n]+)'|([^\s"'<>]+))""")
CONTEXT = re.compile(_CONTEXT, re.IGNORECASE | re.ASCII)
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "key")
# Values that take fewer guesses than ten to this power are no secrets.
GUESSES_LOG10 = 9.0

# Words that people choose in passwords, most frequent first.
COMMON_WORDS = """password qwerty welcome admin love dragon monkey letmein login princess sunshine master football
shadow iloveyou baseball superman batman trustno starwars hello freedom whatever ninja secret summer winter spring
autumn flower computer internet cheese hunter killer soccer hockey jordan michael jennifer thomas robert daniel andrew
charlie george maggie ginger pepper cookie chocolate banana orange purple yellow silver golden diamond angel tiger eagle
phoenix matrix changeme default guest root user test demo example sample token key pass access system server database
oracle mysql windows google apple samsung company office london paris berlin madrid january february march april june
july august september october november december monday tuesday wednesday thursday friday saturday sunday correct horse
battery staple""".split()
PASSWORD_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
# Words of the documents' languages: how many, how often each must occur, and letters in one.
DICTIONARY_WORDS, LEAST_USES = 50_000, 10
SHORTEST_WORD, LONGEST_WORD = 3, 20
LOOKALIKES = str.maketrans("0134578@$!", "oleastbasi")
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_KEY_AT = {key: (x + shift, y) for y, (row, shift) in enumerate(zip(KEY_ROWS, (-1, 0.5, 0.75, 1.25)))
           for x, key in enumerate(row)}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0?[1-9]|1[0-2])\1(?:3[01]|[12]\d|0?[1-9]))?"
                   r"|(?:3[01]|[12]\d|0?[1-9])([-/._]?)(?:1[0-2]|0?[1-9])\2(?:(?:19|20)\d\d|\d\d)")
_SWITCH = log10(5)  # which of the five kinds of span comes next
_LONGEST_UNIT = 32  # characters that a repeat repeats


def _character_cost(c: str) -> float:
    return log10(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000)


def _patterns(value: str, ranks: dict[str, int]) -> list[list[tuple[int, float]]]:
    """For each start, the ends and costs of words and dates."""
    n, low = len(value), value.lower()
    plain, spans = low.translate(LOOKALIKES), [[] for _ in value]
    for i in range(n):
        for j in range(i + SHORTEST_WORD, min(n, i + LONGEST_WORD) + 1):
            rank = ranks.get(low[i:j]) or ranks.get(plain[i:j])
            if rank:
                changed = (low[i:j] not in ranks) + (value[i:j] not in (low[i:j], low[i:j].capitalize()))
                spans[i].append((j, log10(rank + 1) + changed * log10(j - i + 1)))
        if m := _DATE.match(value, i):
            spans[i].append((m.end(), log10(120) if m.end() == i + 4 else log10(120 * 366)))
    return spans


class _Running:
    """Spans that may end at any character and cost more by the logarithm of their length.

    Only starts that can still be the cheapest are kept. A later start with no
    higher cost beats an earlier one for good, and so does an earlier start
    once it is cheaper, as its length grows more slowly in proportion.
    """

    def __init__(self) -> None:
        self.starts: list[tuple[int, float]] = []

    def add(self, start: int, cost: float) -> None:
        while self.starts and self.starts[-1][1] >= cost:
            self.starts.pop()
        self.starts.append((start, cost))

    def cheapest(self, end: int) -> float:
        least, kept = float("inf"), []
        for start, cost in self.starts:
            if (total := cost + log10(end - start)) < least:
                least = total
                kept.append((start, cost))
        self.starts = kept
        return least


def _repeated_units(value: str) -> list[int]:
    """Lengths of the units that stand twice in a row somewhere in the value."""
    codes, found = np.frombuffer(value.encode("utf-32-le", "surrogatepass"), dtype="<u4"), []
    for unit in range(1, min(_LONGEST_UNIT, len(value) // 2) + 1):
        breaks = np.flatnonzero(codes[unit:] != codes[:-unit])
        if np.diff(breaks, prepend=-1, append=len(value) - unit).max() > unit:
            found.append(unit)
    return found


def _repeats(value: str, best: list[float], unit: int) -> Iterator[float]:
    """For each end from 1, the cost of the text up to there if a repeat of `unit` characters ends it."""
    least, same, running = max(2 * unit, 3), 0, [_Running() for _ in range(unit)]
    for end in range(1, len(value) + 1):
        if end > unit and value[end - 1] == value[end - 1 - unit]:
            same += 1
        elif same:
            same, running = 0, [_Running() for _ in range(unit)]
        if same < least - unit:
            yield float("inf")
            continue
        start, now = end - least, running[end % unit]
        now.add(start, best[start] + _SWITCH + sum(map(_character_cost, value[start:start + unit])) - log10(unit))
        yield now.cheapest(end)


def _walks(value: str, best: list[float]) -> Iterator[float]:
    """The same for walks over neighbouring keys, of three keys at least."""
    keys, turns, heading, length, running = [_KEY_AT.get(c) for c in value.lower()], [0] * len(value), None, 1, _Running()
    for end in range(1, len(value) + 1):
        a, b = keys[end - 2] if end > 1 else None, keys[end - 1]
        step = (round(b[0] - a[0]), b[1] - a[1]) if a and b else None
        if step and max(map(abs, step)) == 1:
            turns[end - 1] = turns[end - 2] + (heading not in (None, step))
            heading, length = step, length + 1
        elif length > 1:
            heading, length, running = None, 1, _Running()
        if length < 3:
            yield float("inf")
            continue
        running.add(end - 3, best[end - 3] + _SWITCH + log10(47) - turns[end - 2] * log10(6))
        yield running.cheapest(end) + turns[end - 1] * log10(6)


def guess_cost(value: str, ranks: dict[str, int] = PASSWORD_RANKS) -> float:
    """log10 of the guesses for the cheapest segmentation of `value`.

    `ranks` gives the place of each common word, from 1 for the most frequent.
    Costs of neighbouring spans multiply. Time grows with the value's length,
    not its square: repeats and walks are carried along, and may end anywhere.
    """
    spans = _patterns(value, ranks)
    best = [0.0] + [float("inf")] * len(value)  # cost of the first i characters
    forced = float("inf")  # the same, inside a brute-forced span
    running = zip(_walks(value, best), *(_repeats(value, best, unit) for unit in _repeated_units(value)))
    for i, c in enumerate(value):
        forced = min(forced, best[i] + _SWITCH) + _character_cost(c)
        for end, cost in spans[i]:
            best[end] = min(best[end], best[i] + _SWITCH + cost)
        best[i + 1] = min(best[i + 1], forced, *next(running))
    return best[-1]


def word_ranks(docs: DataFrame, words: int = DICTIONARY_WORDS, least: int = LEAST_USES) -> dict[str, int]:
    """Ranks of common words: those of passwords first, then the most frequent of all documents.

    Values written after credential words aren't counted, so a secret that many
    documents repeat doesn't become a word. Words are taken by whole levels of
    frequency, as many levels as hold at most `words` words; no more leave Spark.
    """
    prose = F.lower(F.regexp_replace("text", "(?i)" + _CONTEXT, " "))
    counts = common.materialise(
        docs.select(F.explode(F.split(prose, r"[^\p{L}]+")).alias("word"))
        .filter(F.char_length("word").between(SHORTEST_WORD, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("uses"))
        .filter(F.col("uses") >= least).withColumn("level", F.floor(F.log2("uses") * 16)), "word-counts")
    taken, lowest = 0, None
    for level, size in sorted(counts.groupBy("level").count().collect(), reverse=True):  # 1024 levels at most
        taken += size
        if taken > words:
            break
        lowest = level
    frequent = [] if lowest is None else sorted(counts.filter(F.col("level") >= lowest).collect(), key=lambda r: (-r["uses"], r["word"]))
    return {w: rank for rank, w in enumerate(dict.fromkeys([*COMMON_WORDS, *(r["word"] for r in frequent)]), 1)}


def find_spans(text: str, ranks: dict[str, int] = PASSWORD_RANKS, guesses_log10: float = GUESSES_LOG10) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text by start, then kind; ends are exclusive."""
    found, low = [], text.lower()
    if any(w in low for w in CONTEXT_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
        for m in CONTEXT.finditer(text):
            value = m[m.lastindex].rstrip(".,;:!?)]}|*#$&%") if m.lastindex == 3 else m[m.lastindex]
            if guess_cost(value, ranks) >= guesses_log10:
                found.append(("guess", m.start(m.lastindex), m.start(m.lastindex) + len(value)))
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every document (doc_id, text), over the whole text.

    Returns doc_id, the number of spans of each kind, base_sha256 over the
    spans of the three base patterns, and spans: every span as
    kind:start:end in code points, comma-joined. A null text counts as empty.
    """
    common.python_tasks(docs.sparkSession)
    ranks = word_ranks(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(t or "", ranks) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | {
                f"n_{k}": [sum(s[0] == k for s in x) for x in found] for k in KINDS} | {
                "base_sha256": [hashlib.sha256(_listed([s for s in x if s[0] != "guess"]).encode()).hexdigest() for x in found],
                "spans": [_listed(x) for x in found]})

    return docs.select("doc_id", "text").mapInPandas(find, "doc_id long, " + "".join(
        f"n_{k} long, " for k in KINDS) + "base_sha256 string, spans string")


def masked(text: str, ranks: dict[str, int] = PASSWORD_RANKS, mask: str = "[secret]") -> str:
    """The text with every secret replaced; of an assignment only the value goes."""
    out, at = [], 0
    for kind, start, end in find_spans(text, ranks):
        start = ASSIGN.match(text, start).start(2) if kind == "assign" else start
        if end > at:
            out += [text[at:start], mask] if start >= at else []
            at = end
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Documents with their secrets masked and n_chars brought in line.

    Texts without secrets, nulls included, and all other columns stay as they are.
    """
    common.python_tasks(docs.sparkSession)
    ranks = word_ranks(docs)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: masked(text, ranks), na_action="ignore")

    changed = docs.withColumn("_masked", mask("text"))
    same = F.col("text").eqNullSafe(F.col("_masked"))
    return changed.withColumns({"n_chars": F.when(same, F.col("n_chars")).otherwise(F.char_length("_masked")),
                                "text": F.col("_masked")}).select(*docs.columns)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in all documents."""
    return scan(common.documents(spark, data_dir))
