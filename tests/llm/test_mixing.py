"""Tests that compare mix targets with hand-computed values, and positions with fine-grained numerical integration."""

from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.mixing import Curriculum, mix_documents, plan_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    has_same_rows,
    read_table_rows,
    with_conflicting_columns,
)


def make_ten_word_documents(spark, counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return documents(
        spark, [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    )


def test_redistributes_budget_from_exhausted_sources(spark):
    # In code point order the weights are Z 3, a 1, é 2, null 3, and the budget is 1,500 words. Z is capped at 100,
    # which pushes null over its cap of 600, leaving 800 to split between weights 1 and 2.
    docs_df = make_ten_word_documents(spark, {"a": 30, "Z": 5, None: 30, "é": 35})
    plan = plan_mix(docs_df, queries.CURRICULUM).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"Z": 100, None: 600, "a": 800 / 3, "é": 1600 / 3})
    words_by_source = Counter()
    for row in plan:
        words_by_source[row.source] += row.taken
    assert words_by_source == {"Z": 100, None: 600, "a": 270, "é": 530}
    assert has_same_rows(
        plan_mix(docs_df.repartition(5), queries.CURRICULUM).collect(), plan
    )


def test_positions_match_inverse_of_integrated_schedules(spark):
    schedules = {
        "early": (4, 0, 0),
        "late": (0, 0, 4),
        "steady": (1, 3, 1),
        "never": (0, 0, 0),
    }
    curriculum = Curriculum(cycle=[(1, 1, 1)], named=schedules)
    docs_df = make_ten_word_documents(spark, dict.fromkeys(schedules, 50))
    plan = plan_mix(docs_df, curriculum).collect()
    times = (np.arange(100_000) + 0.5) / 100_000
    cumulative_demand = {
        name: np.interp(times, [0, 0.5, 1], weights).cumsum() / 200
        for name, weights in schedules.items()
    }
    for name, cumulative_words in cumulative_demand.items():
        positions = sorted(
            position for row in plan if row.source == name for position in row.positions
        )
        expected = np.interp(
            np.arange(5, cumulative_words[-1], 10),
            cumulative_words,
            sum(cumulative_demand.values()),
        )
        np.testing.assert_allclose(positions, expected, atol=0.1)
    source_order = [row.source for row in mix_documents(docs_df, curriculum).collect()]
    assert (Counter(source_order[:100]), Counter(source_order[100:])) == (
        {"early": 50, "steady": 50},
        {"late": 50, "steady": 50},
    )


def test_mix_follows_plan_for_edge_case_rows(spark):
    rows = [
        (*row, ["a", None, ""][i % 3]) for i, row in enumerate(make_edge_case_rows())
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (8, None, "blank"), *[(9, "same row", "copies")] * 30])
    )
    plan = plan_mix(docs_df, queries.CURRICULUM).collect()
    mixed_df = mix_documents(docs_df, queries.CURRICULUM)
    assert len(plan) == docs_df.count() and mixed_df.columns == docs_df.columns
    assert all(
        row.taken == row.size * len(row.positions) <= 2 * row.size for row in plan
    )
    assert [(row.target, row.taken) for row in plan if row.source == "blank"] == [
        (0, 0)
    ]
    planned_order = sorted(
        ((position, row.doc_id) for row in plan for position in row.positions),
        key=lambda entry: entry[0],
    )
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in planned_order
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(documents(spark, []), Curriculum()).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [{"cycle": []}, {"cycle": [(1, -1)]}, {"named": {"a": (1, 2, 3)}}, {"budget": 0}],
)
def test_rejects_invalid_curriculum(wrong):
    with pytest.raises(ValueError):
        Curriculum(**wrong)


def test_each_source_is_within_half_a_document_of_target(spark, medium_dir):
    plan_pdf = queries.curriculum_mix(spark, medium_dir).toPandas().set_index("doc_id")
    rows = read_table_rows(medium_dir, "documents")
    assert plan_pdf["size"].to_dict() == {
        row["doc_id"]: len(row["text"].encode().split()) for row in rows
    }
    source_groups = plan_pdf.groupby({row["doc_id"]: row["source"] for row in rows})
    assert source_groups["target"].first().sum() == pytest.approx(
        1.5 * plan_pdf["size"].sum()
    )
    assert (
        (source_groups["taken"].sum() - source_groups["target"].first()).abs()
        <= source_groups["size"].max() / 2
    ).all()
    assert (plan_pdf["taken"] <= 2 * plan_pdf["size"]).all() and plan_pdf[
        "first_position"
    ].dropna().is_monotonic_increasing
