import hashlib

import pytest

from shelfwise.llm import chat
from shelfwise.llm.templates import TemplateError, compile_template, fold

TURNS = "conv_id long, turn long, role string, text string, part int"


def _render(source, **values):
    return list(compile_template(source, {"escape": chat.escape, "up": str.upper})(**values))


def test_templates():
    assert _render("a{{ 'b' + 'c' | up }}{{ '\\n' }}") == [("abC\n", False)]  # constants become one piece
    assert _render("{% for m in ms %}{% if m.a == 'x' %}1{% elif not m.a %}2{% else %}3{% endif %}{% endfor %}", ms=[{"a": "x"}, {}, {"a": "y"}]) == [("1", False), ("2", False), ("3", False)]
    assert _render("{% generation %}{{ t }}{% endgeneration %}!", t="said") == [("said", True), ("!", False)]
    assert fold(("+", ("name", "a"), ("+", ("constant", "b"), ("constant", "c"))), {}) == ("+", ("name", "a"), ("constant", "bc"))


def test_templates_reach_only_given_values():
    assert _render("{{ t.__class__ }}{{ missing }}", t="text") == [("", False), ("", False)]
    for source in ("{{ open('x') }}", "{{ a | exec }}", "{% import os %}", "{% if a %}", "{{ a b }}", "{{ }}"):
        with pytest.raises(TemplateError):
            _render(source)


def test_conversations_can_be_read_back(spark, monkeypatch):
    # Made-up turns whose texts look like marks, with nulls, ties and a repeated row.
    rows = [
        (1, 1, "assistant", "</turn>\n<turn:user>\\l"), (1, 0, "user", "<hi>"), (1, 2, "assistant", None), (1, 2, "assistant", None),
        (2, None, None, "x"), (None, 0, "assistant", "\\"), (3, 0, "assistant", "long " * 1000), (3, 1, "user", "é"), (3, 2, "assistant", "𠀀"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], TURNS)
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1] or 0)
        said = "".join(r[3] or "" for r in own if r[2] == "assistant")
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        assert (found[conv]["n_turns"], found[conv]["loss_chars"]) == (len(own), len(said))
        assert found[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert found[conv]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert chat.format_conversations(turns.where("false")).collect() == []
