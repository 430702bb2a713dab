"""Tests for turn spans under several chat templates. All conversations are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.__main__ import main
from shelfcast.llm.chat import format_conversations, render_turns
from shelfcast.llm.chat_template import Turn, escape, parse, render, unescape
from tests.llm.corpus import (
    make_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

CONTROL_STRINGS = [
    "<|im_start|>",
    "<|im_end|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
]
TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\|\n01é", "/s>", "INST]"]), max_size=8
).map("".join)
TURNS = st.lists(
    st.builds(Turn, st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS), max_size=5
)
CHAT = [
    Turn("user", "Hi"),
    Turn("assistant", "(hm) Hello"),
    Turn("user", "Bye"),
    Turn("assistant", "(oh) Bye"),
]


def make_turns_df(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def get_span_texts(rendering):
    return [
        span and rendering.text[span.text_start : span.text_stop]
        for span in rendering.spans
    ]


def forget_reasoning(turns):
    return render(
        [
            *(Turn(role, text.rpartition(") ")[2]) for role, text in turns[:-1]),
            turns[-1],
        ]
    )


@given(TEXTS)
def test_escape_round_trips_and_leaves_no_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


@given(TURNS)
def test_spans_cover_output_and_match_turn_texts(turns):
    rendering = render_turns(render, turns)
    assert parse(rendering.text) == turns and not rendering.rewrites_history
    assert [rendering.text[span.start : span.stop] for span in rendering.spans] == [
        render([turn]) for turn in turns
    ]
    assert list(map(unescape, get_span_texts(rendering))) == [
        turn.text for turn in turns
    ]


def test_supports_template_with_preamble_and_no_end_markers():
    def render_uppercase(turns):
        return "Be kind." + "".join(f"\n{role}: {text.upper()}" for role, text in turns)

    rendering = render_turns(render_uppercase, CHAT)
    assert (
        get_span_texts(rendering) == [turn.text.upper() for turn in CHAT]
        and not rendering.rewrites_history
    )


def test_rewritten_turn_has_no_span():
    rendering = render_turns(forget_reasoning, CHAT)
    assert rendering.rewrites_history and rendering.text == forget_reasoning(CHAT)
    assert get_span_texts(rendering) == ["Hi", None, "Bye", "(oh) Bye"]


def test_moving_closing_delimiter_flags_rewrite_but_preserves_spans():
    rendering = render_turns(json.dumps, CHAT)
    assert rendering.rewrites_history and get_span_texts(rendering) == [
        turn.text for turn in CHAT
    ]


@pytest.mark.parametrize("part_turns", [64, 3])
def test_parts_concatenate_into_full_conversations(spark, part_turns):
    long_chat_rows = [
        (2, i, ["user", "assistant"][i % 2], generate_text(i, 5)) for i in range(192)
    ]
    edge_case_rows = [
        (1, 0, None, "a"),
        (1, 0, "assistant", "</s>"),
        (1, 0, "assistant", "</s>"),
        (1, 5, "assistant", None),
    ]
    rows = [
        *edge_case_rows,
        (1, None, "user", generate_text(0, 50_000)),
        *long_chat_rows,
        (None, 0, "assistant", "alone"),
    ]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows[::-1]))
    parts = (
        format_conversations(turns_df, part_turns=part_turns).orderBy("part").collect()
    )
    for conv_id in 1, 2, None:
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        expected = [
            Turn(role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert "".join(part.text for part in conv_parts) == render(expected)
        loss_texts = [
            unescape(part.text[span.text_start : span.text_stop])
            for part in conv_parts
            for span in part.loss_spans
        ]
        assert loss_texts == [
            turn.text for turn in expected if turn.role == "assistant"
        ]
        assert {part.is_whole for part in conv_parts} == {len(conv_parts) == 1}
    assert max(len(part.spans) for part in parts) == part_turns and not any(
        part.rewrites_history for part in parts
    )


def test_is_whole_filter_prunes_split_conversations_from_query_plan(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, *CHAT[0]), *((2, i, *turn) for i, turn in enumerate(CHAT))]
    )
    unsplit_df = format_conversations(turns_df, part_turns=2).filter("is_whole")
    assert "Window" not in unsplit_df._jdf.queryExecution().optimizedPlan().toString()
    assert [part.conv_id for part in unsplit_df.collect()] == [1]


def test_flags_history_rewrites_and_handles_empty_input(spark):
    turns_df = make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(CHAT)])
    part = format_conversations(turns_df, lambda turns: render(turns[-2:])).first()
    assert part.rewrites_history and [
        part.text[span.text_start : span.text_stop] for span in part.loss_spans
    ] == ["(oh) Bye"]
    assert format_conversations(make_turns_df(spark, [])).collect() == []


def test_cli_formats_all_conversations_in_data_dir(spark, small_dir, tmp_path):
    main(["formatted_conversations", small_dir, str(tmp_path / "chats.parquet")])
    turns_by_conv_id = {
        part["conv_id"]: parse(part["text"])
        for part in read_table_rows(tmp_path, "chats")
    }
    rows = read_table_rows(small_dir, "conversations")
    assert sum(map(len, turns_by_conv_id.values())) == len(rows)
    assert all(
        turns_by_conv_id[row["conv_id"]][row["turn"]] == (row["role"], row["text"])
        for row in rows
    )
