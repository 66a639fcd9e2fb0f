"""Turns read back from rendered conversations.  All chat turns here are made up for the tests."""

from hypothesis import given
from hypothesis import strategies as st

from hearthbook.llm.chat import escape, format_conversations, instruction_template, read_turn, render, unescape

TEXTS = st.text("[/INST]<s>\\ é\n", max_size=30) | st.lists(st.sampled_from(
    ["[INST]", "[/INST]", "</s>", "<s>", "\\", "[INST\\]", "</s\\\\>", "]", ">", "x", " "])).map("".join)


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=5))
def test_turns_come_back(turns):
    found = render(turns, instruction_template, ("user",))
    assert found.rewritten is None
    assert [read_turn(found.text[s.start:s.end]) for s in found.spans] == turns
    assert [unescape(found.text[s.text_start:s.text_end]) for s in found.spans] == [text for _, text in turns]
    for text in (t for turn in turns for t in turn):
        assert not any(c in escape(text) for c in ("[INST]", "[/INST]", "</s>", "<s>"))


def test_templates_that_rewrite_history():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]
    last_only = lambda t: "".join(f"{r}:{x if r == 'user' or i == len(t) - 1 else ''};" for i, (r, x) in enumerate(t))
    assert render(turns, last_only, ()) [1:] == (None, 2)
    ends_once = lambda t: "".join(f"{r}:{x};" for r, x in t) + "END"
    assert render(turns, ends_once, ()).rewritten == 0
    assert render([("user", " a ")], lambda t: "".join(x.strip() + ";" for _, x in t), ()).spans[0].text_end == 1


def test_table(spark):
    rows = [(1, 2, "assistant", "yes </s>", 0), (1, 1, "user", None, 0), (1, 1, None, "b", 0), (2, 5, "assistant", "x", 0),
            (2, 5, "assistant", "x", 0), (None, None, None, None, 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, spans int")
    got = {r.conv_id: r for r in format_conversations(df).collect()}
    turns = {k: [read_turn(r.formatted[s.start:s.end]) for s in r.spans] for k, r in got.items()}
    assert turns == {1: [("", "b"), ("user", ""), ("assistant", "yes </s>")], 2: [("assistant", "x")] * 2, None: [("", "")]}
    assert [s.trained for s in got[1].spans] == [False, False, True]
    assert format_conversations(df.limit(0)).count() == 0
