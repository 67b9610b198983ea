"""Tests for chat templating and formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitscreen.llm import chat, queries, templates
from orbitscreen.llm.corpus import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, table, collect_sorted_tuples

INJECTION_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "\\",
    "<",
    "/turn>",
    "<\\/turn>",
    "assistant",
    "\n",
    "😀",
]


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def render_template(tree: list, **scope) -> templates.Output:
    templates.generate(tree)(scope, output := templates.Output())
    return output


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("{{ 'a' + name | upper ~ 1 }}{{ missing }}{{ '}}' }}", "aBO1}}"),
        (
            "{{ 7 % 4 - -1 }} {{ not 1 == 2 and 'x' or 'y' }} {{ 'b' not in name }}",
            "4 x False",
        ),
        (
            "{% if n > 5 %}big{% elif n >= 2 %}some{% else %}few{% endif %}{{ 'y' if false }}",
            "some",
        ),
        (
            "{% for x in [1, n, 3] %}{{ loop.index }}:{{ x }}{{ '' if loop.last else ',' }}{% endfor %}",
            "1:1,2:2,3:3",
        ),
        (
            "a \n{%- set n = n + 1 -%}\n {# it's skipped #}{{ n }}{{ name[-1] }}{{ name[5] }}",
            "a3o",
        ),
        (
            "{{ name.__class__ }}{{ name['__len__'] }}{{ [].append }}{{ __builtins__ }}",
            "",
        ),
    ],
)
def test_constant_folding_preserves_rendered_output(source, text):
    tree = templates.parse(source)
    variables = {"name": "bo", "n": 2}
    for variant in (tree, templates.fold(tree, {}), templates.fold(tree, variables)):
        assert "".join(render_template(variant, **variables).parts) == text


def test_constant_folding_collapses_static_expressions():
    source = "{{ bos }}{% if mode == 'x' %}{{ ('a' ~ 1) | upper }}{% else %}{{ other }}{% endif %}!{{ true and rest }}"
    folded = templates.fold(templates.parse(source), {"bos": "<s>", "mode": "x"})
    assert folded == [
        ("print", ("constant", "<s>A1!")),
        ("print", ("variable", "rest")),
    ]


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('f') }}",
        "{{ a | attr }}",
        "{% import 'os' %}",
        "{% if a %}",
        "{% endfor %}",
    ]
    + ["{{ a", "{{ [a }}", "{{ }}"],
)
def test_parse_rejects_unsupported_or_malformed_syntax(source):
    with pytest.raises(templates.TemplateError):
        templates.parse(source)


@pytest.mark.parametrize(
    "source", ["no loop", "{{ messages[0] }}{% for m in messages %}{% endfor %}"]
)
def test_chat_template_requires_exactly_one_messages_loop(source):
    with pytest.raises(templates.TemplateError):
        chat.ChatTemplate(source)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(INJECTION_FRAGMENTS)).map("".join))
def test_escaping_prevents_marker_injection(text):
    chat.TAGGED_TURNS.render_turn("assistant", text, 0, 1, output := templates.Output())
    formatted, [(start, end)] = "".join(output.parts), output.spans
    assert [formatted.count(marker) for marker in ("<turn>", "<text>", "</turn>")] == [
        1,
        1,
        1,
    ]
    assert chat.unescape(formatted[start:end]) == text


def test_formatted_conversations_round_trip(spark):
    roles = ["user", "assistant", None, "<text>assistant"]
    rows = [
        (1, turn, roles[turn % 4], text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, *INJECTION_FRAGMENTS] * 3)
    ]
    rows += [(2, turn - 700, roles[turn % 2], f"turn {turn}") for turn in range(3_000)]
    rows += [
        (3, turn, "assistant", text)
        for turn, text in [(None, "z"), (1, "b"), (1, "a"), (1, "a"), (0, None)]
    ]
    rows += [
        (None, 0, "user", "a"),
        *((None, turn, "assistant", "long " * 300_000) for turn in (1, 2, 3)),
    ]

    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    normalized_rows = [
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, turns in groupby(normalized_rows, lambda row: row[0]):
        turns = [row[3:] for row in sorted(turns, key=lambda row: row[1:])]
        transcript = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss_text = "".join(t for r, t in turns if r == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                compute_digest(transcript),
                len(loss_text),
                compute_digest(loss_text),
            )
        )
    formatted_df = chat.format_conversations(make_turns_df(spark, rows[::-1]))
    assert collect_sorted_tuples(
        chat.compute_audit_digests(formatted_df).drop("formatted_chars")
    ) == sort_rows(expected)


def test_chunked_rendering_matches_full_rendering(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 4)
    source = """{% set mark = '#' %}{{ bos }}{% for m in messages %}{{ mark ~ loop.index }}/{{ loop.length }} \
{% generation %}{{ m.content }}{% endgeneration %}{{ '' if loop.last else '|' }}{% endfor %}END"""
    rows = [(1, 3 * turn, "assistant", f"t{turn}") for turn in range(9)]
    parts = sorted(
        chat.format_conversations(
            make_turns_df(spark, rows), chat.ChatTemplate(source, (), {"bos": "^"})
        ).collect()
    )
    full_output = render_template(
        templates.parse(source), bos="^", messages=[{"content": row[3]} for row in rows]
    )
    assert len(parts) > 1 and "".join(part.text for part in parts) == "".join(
        full_output.parts
    )
    assert [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ] == [row[3] for row in rows]


def test_is_whole_flags_only_single_part_conversations(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 4)
    turns_by_conv_id = {1: [0, 1, 2], 2: [9], 3: [None, None], 4: [3, 4], 5: [0, None]}
    rows = [
        (conv_id, turn, "user", "a")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    rows += [(6, 0, "user", "a" * chat.CHUNK_BYTES), (6, 1, "user", "a")]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows))
    expected = [
        (1, True),
        (2, True),
        (3, True),
        *[(4, False), (5, False), (6, False)] * 2,
    ]
    assert collect_sorted_tuples(
        formatted_df.select("conv_id", "is_whole")
    ) == sort_rows(expected)
    audit_df = chat.compute_audit_digests(
        formatted_df.selectExpr("'extra' AS digests", "*")
    )
    assert collect_sorted_tuples(audit_df.select("conv_id", "n_turns")) == [
        (1, 3),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 2),
        (6, 2),
    ]


def test_loss_spans_cover_only_assistant_text(spark, sample_dir):
    assistant_df = (
        read_table(spark, sample_dir, "conversations")
        .filter("role = 'assistant'")
        .orderBy("conv_id", "turn")
    )
    formatted_rows = sorted(
        queries.formatted_conversations(spark, sample_dir).collect()
    )
    loss_texts = [
        chat.unescape(row.text[start:end])
        for row in formatted_rows
        for start, end in row.loss_spans
    ]
    assert loss_texts == [row.text for row in assistant_df.collect()]


def test_handles_empty_input(spark):
    assert chat.compute_audit_digests(
        chat.format_conversations(make_turns_df(spark, []))
    ).isEmpty()
