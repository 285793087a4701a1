"""Conversation templates on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from lastmile.llm import chat_format


def test_turns_and_generated_parts_are_read_back(spark):
    # Made-up turns full of control strings, whole, escaped and in pieces.
    rng = random.Random(3)
    signs = [*chat_format.CONTROLS, "<", "|", "\\", "<\\|end|>", "<\\\\/s>", "s>", "[", "INST]", "\n", "é😀", " ok "]
    said = lambda: "".join(rng.choices(signs, k=rng.randint(0, 8)))
    roles = ["user", "assistant", "assistant", "system", "<|text|>\n", "<"]
    rows = [(c, t, rng.choice(roles), said()) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(100, None, None, None), (100, 1, "assistant", "b"), (100, 1, "assistant", "a"), (100, 1, "assistant", "a"), (None, 1, "user", "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(table)).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    assert found.keys() == {r[0] for r in rows}
    for conv_id, r in found.items():
        turns = sorted((x for x in rows if x[0] == conv_id), key=order)
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        loss = "".join(text for _, _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_escaped_texts_hold_no_control_string():
    escape, rng = chat_format.Escape(), random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "\\", "/s>", "s>", "[", "INST]", "|end|>", "x"], k=8))
        assert not any(c in escape(text) for c in chat_format.CONTROLS) and escape.undo(escape(text)) == text
    with pytest.raises(ValueError):
        chat_format.Escape(["<a<"])


def test_template_language():
    render = chat_format.compile_template(
        "{{ 'a' + 'b' }}{% if 1 == 2 %}never{% elif n > 1 and not off %}many{% else %}few{% endif %}"
        "{% for x in items %}[{{ x['k'] | trim if x.k else '-' }}{% generation %}{{ n }}{% endgeneration %}]{% endfor %}")
    items = [{"k": " z "}, {"k": ""}]
    assert render({"n": 2, "off": False, "items": items}) == ("abmany[z2][-2]", [(8, 9), (12, 13)])
    assert render({"n": 1, "off": False, "items": []}) == ("abfew", [])


def test_constant_parts_are_computed_once():
    nodes, _ = chat_format.Parser("a{{ 'b' + 'c' }}{% if 'x' in 'xyz' %}d{% else %}{{ n }}{% endif %}e", {}).block()
    assert chat_format.fold(nodes) == [chat_format.Text("abcde")]


@pytest.mark.parametrize("source", [
    "{{ open('x') }}", "{{ turns.__class__ }}", "{{ (lambda: 1) }}", "{{ [x for x in turns] }}", "{% for x in turns %}", "{% import os %}", "{{ x | exec }}"])
def test_templates_can_neither_call_nor_look_inside_objects(source):
    with pytest.raises((ValueError, TypeError)):
        chat_format.compile_template(source)({"turns": []})
