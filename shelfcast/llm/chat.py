"""Render conversations with any chat template and compute turn spans, treating the template as a black box.

A template is a function from turns to a string. It is called on successively longer prefixes of a conversation,
and the text appended to the previous output is the new turn. If an output does not start with the previous one,
the template has rewritten history, for instance by dropping earlier reasoning, and a loss mask built
incrementally would be wrong.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm import chat_template
from shelfcast.llm.chat_template import Turn
from shelfcast.llm.words import coalesce_empty
from shelfcast.operators.ordering import with_group_row_number
from shelfcast.workspace import stash

Template = Callable[[Sequence[Turn]], str]


class Span(NamedTuple):
    """Zero-based code point offsets of a turn and of its text in the rendered output. End offsets are exclusive."""

    start: int
    stop: int
    text_start: int
    text_stop: int


class RenderedChat(NamedTuple):
    """Rendered output with one span per turn. The span is ``None`` if the turn was later rewritten."""

    text: str
    spans: list[Span | None]
    rewrites_history: bool


_SPAN_TYPE = pa.struct(dict.fromkeys(Span._fields, pa.int64()))
_PART_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(_SPAN_TYPE),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "rewrites_history": pa.bool_(),
    }
)
_PARTS_PER_BATCH = 256


def format_conversations(
    turns_df: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 64,
    context_turns: int = 2,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, text, spans, loss_spans, rewrites_history``.

    The loss mask covers ``text_start`` to ``text_stop`` of each span in ``loss_spans``. Conversations are split
    into parts of ``part_turns`` turns, numbered from 0, whose texts concatenate to the full conversation. Each
    part is rendered with the preceding ``context_turns`` turns as context. This keeps the cost linear and
    distributes arbitrarily long conversations across the cluster. A final column, ``is_whole``, flags
    single-part conversations. Filters on it are pushed down before any turn is shuffled or rendered.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A null role
    or text is treated as empty, and rows without a ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not 0 < context_turns <= part_turns:
        raise ValueError(
            f"need some context, and no more than a part: {context_turns=}, {part_turns=}"
        )

    @arrow_udf(from_arrow_type(_PART_TYPE))
    def render_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), _PARTS_PER_BATCH):
                parts = batch.slice(offset, _PARTS_PER_BATCH).to_pylist()
                yield pa.array(
                    [_render_part(template, loss_roles, part) for part in parts],
                    _PART_TYPE,
                )

    parts_df = _split_conversations(turns_df, part_turns, context_turns)
    return parts_df.withColumn("done", render_parts("turns")).select(
        "conv_id", "part", "done.*", "is_whole"
    )


def render_turns(
    template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> RenderedChat:
    """Render ``turns`` after ``context``, returning the added text and the span of each turn."""
    history = list(context)
    output = template(history) if history else ""
    base_offset, spans, rewrites_history = len(output), [], False
    for turn in turns:
        prev_output, output = output, template([*history, turn])
        prefix_length = _common_prefix_length(prev_output, output)
        if prefix_length < len(prev_output):
            base_offset, rewrites_history = min(base_offset, prefix_length), True
            spans = [_clip_span(span, prefix_length) for span in spans]
        # Render with two different placeholder texts: the common prefix and suffix come from the template.
        probe_a, probe_b = (
            template([*history, Turn(turn.role, placeholder)]) for placeholder in "01"
        )
        text_start = min(
            _common_prefix_length(probe_a, probe_b),
            _common_prefix_length(probe_a, output),
        )
        tail_a, tail_b, output_tail = (
            text[text_start:][::-1] for text in (probe_a, probe_b, output)
        )
        text_stop = len(output) - min(
            _common_prefix_length(tail_a, tail_b),
            _common_prefix_length(tail_a, output_tail),
        )
        spans.append(
            Span(min(prefix_length, text_start), len(output), text_start, text_stop)
        )
        history.append(turn)
    return RenderedChat(
        output[base_offset:],
        [span and Span(*(offset - base_offset for offset in span)) for span in spans],
        rewrites_history,
    )


def _clip_span(span: Span | None, prefix_length: int) -> Span | None:
    """Clip a span to the first ``prefix_length`` unchanged code points, or return ``None`` if its text extends past them."""
    return (
        span._replace(stop=min(span.stop, prefix_length))
        if span and span.text_stop <= prefix_length
        else None
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search to avoid a per-character Python loop."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if left[low:mid] == right[low:mid] else (low, mid - 1)
    return low


def _render_part(
    template: Template, loss_roles: Sequence[str], rows: list[dict]
) -> dict:
    context, turns = (
        [Turn(row["role"], row["text"]) for row in rows if row["own"] == in_part]
        for in_part in (False, True)
    )
    text, spans, rewrites_history = render_turns(template, turns, context)
    loss_spans = [
        span for span, turn in zip(spans, turns) if span and turn.role in loss_roles
    ]
    return {
        "text": text,
        "spans": spans,
        "loss_spans": loss_spans,
        "rewrites_history": rewrites_history,
    }


def _split_conversations(
    turns_df: DataFrame, part_turns: int, context_turns: int
) -> DataFrame:
    """Collect each part's ``turns`` in order, context first. Single-part conversations are shuffled only once."""
    normalized_df = turns_df.select(
        coalesce_empty(col("conv_id").cast("string")).alias("conversation"),
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    sort_columns = ["unnumbered", "turn", "role", "text"]
    long_conversations_df = stash(
        normalized_df.groupBy("conversation").count().where(col("count") > part_turns)
    )
    single_part_df = normalized_df.join(
        long_conversations_df, "conversation", "left_anti"
    )
    single_part_df = single_part_df.withColumns(
        {"part": lit(0), "own": lit(True), "is_whole": lit(True)}
    )

    # Use the source partition ID as a tiebreaker so that a large run of duplicate rows can span multiple blocks.
    to_split_df = normalized_df.withColumn("origin", spark_partition_id()).join(
        long_conversations_df, "conversation", "left_semi"
    )
    numbered_df = with_group_row_number(
        to_split_df, "conversation", [*sort_columns, "origin"], "place"
    )
    primary_part, lookahead_part = (
        floor((col("place") - 1 + offset) / part_turns) for offset in (0, context_turns)
    )
    multi_part_df = numbered_df.withColumn(
        "part", explode(sequence(primary_part, lookahead_part))
    )
    multi_part_df = multi_part_df.withColumns(
        {"own": col("part") == primary_part, "is_whole": lit(False)}
    )

    sorted_turns = sort_array(collect_list(struct("own", *sort_columns))).alias("turns")
    parts_df = (
        single_part_df.unionByName(multi_part_df.select(*single_part_df.columns))
        .groupBy("conv_id", "part", "is_whole")
        .agg(sorted_turns)
    )
    return parts_df.where(array_contains("turns.own", True))
