"""The conversations here are made up, with texts that imitate the template's marks."""

from hashlib import sha256

import pytest
from hypothesis import given, settings, strategies as st

from tidelog.llm.chat_format import END, NotConversation, format_conversations, parse, read_back, render, unescape

PIECES = st.lists(st.sampled_from(["\\", "### ", "</turn>", ": ", "#", "<", "\n", " ", "a", "/turn>", "</turn", ":", "é"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES | st.text()), max_size=4))
def test_every_conversation_survives(turns):
    rendered = [render(*t) for t in turns]
    assert parse("".join(r for r, _, _ in rendered)) == turns
    assert [unescape(r[a:b]) for r, a, b in rendered] == [t for _, t in turns]


def test_plain_texts_stay_as_they_are():
    assert render("user", "a \\ b")[0] == "### user: a \\ b</turn>\n"
    assert render("user", "say </turn>")[0] == "### user: say \\</turn></turn>\n"


@pytest.mark.parametrize("text", ["x", "### user", "### user: a", "### user: a### b: c</turn>\n", "### user: a</turn>b"])
def test_texts_outside_the_grammar(text):
    with pytest.raises(NotConversation):
        parse(text)


ROWS = [(1, 0, "system", "be kind"), (1, 2, "assistant", r"\### user: </turn> ok"), (1, 1, "user", None), (2, None, None, ""),
        (2, 0, "assistant", "x" * 100_000), (2, 0, "assistant", "x" * 100_000), (3, 5, "user", "é\\")]


@pytest.mark.parametrize("part_chars", [1, 1 << 20])
def test_tables_read_back(spark, part_chars):
    turns = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "conv_id long, turn long, role string, text string, formatted string, part int")
    formatted = format_conversations(turns, part_chars)
    assert formatted.count() == (len(ROWS) if part_chars == 1 else 3)
    got = {r["conv_id"]: r for r in read_back(formatted).collect()}
    for conv in (1, 2, 3):
        rows = [(r or "", t or "") for _, n, r, t in sorted((r for r in ROWS if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))]
        learned = "".join(t for r, t in rows if r == "assistant")
        assert tuple(got[conv])[1:5] == (len(rows), sha256("".join(f"{r}\n{t}\n" for r, t in rows).encode()).hexdigest(),
                                         len(learned), sha256(learned.encode()).hexdigest())
        assert got[conv]["formatted_chars"] == sum(len(render(*r)[0]) for r in rows) > len(END)
    assert read_back(format_conversations(turns.limit(0))).count() == 0
