"""Tests that compare suffix-array search with a brute-force scan."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from shelfcast.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    documents,
    make_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    has_same_rows,
    read_table_rows,
    with_conflicting_columns,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def benchmark(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def reference_findings(rows, items, ngram_size=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), len(hit_positions), sorted(item_ids)


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_is_sorted(words):
    words = [*words, 3]
    assert list(suffix_array(np.array(words))) == sorted(
        range(len(words)), key=lambda start: words[start:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_hits_match_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = Random(0)
    rows = make_edge_case_rows() + [
        (100 + n, " ".join(rng.choices("aBc", k=rng.randint(0, 40))))
        for n in range(150)
    ]
    rows += [(300, "b " * 500), (301, "the first half"), (302, "and the second")]
    items = [(n, "-".join(rng.choices("Abc", k=rng.randint(3, 12)))) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "two words"),
        (3, "ONE"),
        (22, "b " * 30),
        (22, "b " * 30),
    ]
    items += [
        (23, "first half and the"),
        (24, generate_text(10, 60_000)[-200:]),
        (25, "中文 😀"),
    ]
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        benchmark(spark, items),
        5,
        block_bytes,
    )
    assert has_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(),
        reference_findings(rows, items, 5),
    )


def test_locates_longest_matches(spark):
    item_words = [f"w{i}" for i in range(30)]
    docs_df = documents(
        spark,
        [
            (1, " ".join(["x", *item_words[2:14], "y", *item_words[15:29]])),
            (2, " ".join(item_words[:9])),
            (3, None),
        ],
    )
    benchmark_df = benchmark(
        spark, [(7, " ".join(item_words)), (8, "z w0 w1 z"), (9, "absent")]
    )
    first_doc = find_contamination(docs_df, benchmark_df).filter("doc_id = 1").first()
    assert (first_doc.n_hit, first_doc.longest_match, first_doc.spans) == (
        26,
        14,
        [("7", 1, 13), ("7", 14, 28)],
    )
    assert has_same_rows(
        find_longest_matches(docs_df, benchmark_df).collect(),
        [("7", 14, 1, 14, 15), ("8", 2, 2, 0, 1)],
    )


def test_drops_only_contaminated_rows_without_shuffle(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, generate_text(8, 30))])
    )
    assert has_same_rows(
        filtered_df.collect(),
        [row for row in docs_df.collect() if row.text != generate_text(8, 30)],
    )
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_searches_all_shards_in_batch(spark):
    rows = [(n, f"{'x' * 300_000} {generate_text(n, 20)}") for n in range(20)]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, [(n, generate_text(n, 20)) for n in range(0, 20, 3)]),
    )
    assert has_same_rows(
        result_df.select("doc_id", "n_hit").collect(),
        [(n, 0 if n % 3 else 20) for n in range(20)],
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        documents(spark, make_edge_case_rows()), benchmark(spark, [])
    ).count() == len(make_edge_case_rows())
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_contamination_report_matches_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    items = [tuple(row.values()) for row in read_table_rows(medium_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_findings(rows, items)
    ]
    assert has_same_rows(
        queries.benchmark_contamination(spark, medium_dir)
        .drop("longest_match")
        .collect(),
        expected,
    )
    assert any(row[-1] for row in expected)
