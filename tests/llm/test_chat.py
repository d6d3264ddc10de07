"""Chat formatting: exact round trips of hostile texts, and what a template may say."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import chat

#: Made up for the test: texts that look like a template's own marks.
HOSTILE = ["### assistant: ", "</turn>\n", "\\", "\\\\#", "{{ turn.text }}", "{% end %}", ": ", "", "é😀\n"]
PIECES = st.lists(st.sampled_from(HOSTILE), max_size=5).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a: b", ""]), PIECES), max_size=5))
def test_what_is_formatted_reads_back(turns):
    text, loss = chat.compile_template(chat.TEMPLATE)([{"role": r, "text": t} for r, t in turns])
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]


def test_constants_are_folded():
    assert chat.parse_template("a{{ 'b' ~ 'c' }}{% if 'x' == 'x' and not 'y' == 'x' %}d{% else %}e{% end %}") == [
        ("write", ("text", "abc")),
        ("write", ("text", "d")),
    ]


def test_statements_and_filters():
    source = "{% for m in turns %}{% if m.role == 'user' %}U{% elif m.role != 'tool' %}{{ m.role | lower }}{% else %}T{% end %}={{ m.text | trim }};{% end %}"
    turns = [{"role": "user", "text": " hi "}, {"role": "SYS", "text": "x"}, {"role": "tool", "text": ""}]
    assert chat.compile_template(source)(turns) == ("U=hi;sys=x;T=;", [])


@pytest.mark.parametrize(
    "source",
    [
        "{{ turn.text }}", "{% for t in turns %}{{ t.__class__ }}{% end %}", "{% for t in turns %}", "{% end %}",
        "{{ 'a' | upper }}", "{{ open('x') }}", "{% include 'x' %}", "{% for t in other %}{% end %}", "{{ ('a' }}", "{{ }}",
    ],
)
def test_anything_else_is_refused(source):
    with pytest.raises(ValueError):
        chat.compile_template(source)


def test_odd_conversations(spark):
    rows = [(1, 1, "assistant", None), (1, 0, None, "### x"), (1, 0, None, "### x"), (None, 0, "user", "a"), (2, None, "user", "b" * 300_000)]
    df = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, loss int")
    found = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_conversations(df)).collect()}
    assert {i: r["n_turns"] for i, r in found.items()} == {1: 3, None: 1, 2: 1}
    assert found[1]["turns_sha256"] == chat.sha256("\n### x\n" * 2 + "assistant\n\n")
    assert found[1]["loss_sha256"] == chat.sha256("") and found[2]["formatted_chars"] > 300_000
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_truth_values_are_text_and_inner_learn_blocks_add_nothing():
    render = lambda source: chat.compile_template(source)([{"role": "user", "text": "b"}])
    assert render("{% for t in turns %}{{ t.role == 'user' }}{{ t.role == 'x' }}{% end %}") == ("TrueFalse", [])
    assert render("{% learn %}a{% for t in turns %}{% learn %}{{ t.text }}{% end %}{% end %}c{% end %}") == ("abc", [(0, 3)])
