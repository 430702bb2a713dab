"""Test token records for parity with the tokenizers library, exact round trips and corruption detection."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from shelfcast.llm import queries, tokenizing
from shelfcast.llm.records import (
    CorruptRecord,
    Record,
    ShardReader,
    serialize_record,
    deserialize_record,
    write_shard,
)
from shelfcast.llm.token_files import (
    is_sorted_by_id,
    read_token_files,
    write_token_files,
)
from shelfcast.llm.tokenizing import Encoder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
    read_table_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,!'a1é×ßя中😀\x00\x85\xa0　",
    " ",
    "the",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return reference, Encoder(reference.to_str())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(encoders, texts):
    reference, encoder = encoders
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        get_token_ids(reference, text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    encoder = Encoder(tokenizer.to_str())
    for text in (generate_text(seed % 7, 100) + f" {seed}!" for seed in range(30)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            get_token_ids(tokenizer, text)
        ]


def test_detects_corruption_or_truncation_at_every_byte():
    frame = serialize_record(Record(5, np.array([1, 2, 60_000], np.uint16)))
    assert len(frame) == 8 + 4 + 10 + 6 + 4 and deserialize_record(
        frame
    ).ids.tolist() == [1, 2, 60_000]
    # The corruption is synthetic: flip a bit or truncate the frame at each offset.
    for offset, byte in enumerate(frame):
        for corrupted in (
            frame[:offset] + bytes([byte ^ 1]) + frame[offset + 1 :],
            frame[:offset],
        ):
            with pytest.raises(CorruptRecord):
                deserialize_record(corrupted)


def test_index_supports_shuffled_reads_and_writes_are_idempotent(tmp_path):
    frames = [
        serialize_record(Record(doc_id, np.arange(doc_id, dtype=np.uint32)))
        for doc_id in range(50)
    ]
    for _ in range(2):
        write_shard(str(tmp_path / "shard"), frames)
    assert sorted(os.listdir(tmp_path)) == ["shard.idx", "shard.rec"]
    with ShardReader(str(tmp_path / "shard")) as shard:
        shuffled_ids = [record.doc_id for record in shard.shuffled(1)]
        assert shuffled_ids != sorted(shuffled_ids) == list(range(50))
        assert shuffled_ids == [record.doc_id for record in shard.shuffled(1)]
        assert shard[-1].ids.tolist() == list(range(49))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, tokenizer, end_id):
    rows = make_edge_case_rows() + [(100 + n, generate_text(n, 50)) for n in range(40)]
    output_dir = str(tmp_path / "a 100% folder")
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs, output_dir, queries.tokenizer_file(), end_id, shard_bytes=6000
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (doc_id, [*get_token_ids(tokenizer, text), end_id]) for doc_id, text in rows
    ]
    assert has_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) for row in actual[:-1]), initial=0)
    )
    assert len({row.shard for row in actual}) > 1
    with ShardReader(actual[9].shard) as shard:
        assert shard[actual[9].record].ids.tolist() == actual[9].ids


def test_presorted_table_preserves_stored_order(spark, tmp_path):
    docs = documents(spark, [(n, generate_text(n, 300 - n)) for n in range(200)])
    docs.repartitionByRange(5, desc("doc_id")).sortWithinPartitions(
        desc("doc_id")
    ).write.parquet(f"{tmp_path}/in")
    stored_df = spark.read.parquet(f"{tmp_path}/in")
    write_token_files(
        stored_df, f"{tmp_path}/out", queries.tokenizer_file(), 2, order=None
    )
    actual = (
        read_token_files(spark, f"{tmp_path}/out", with_ids=False)
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in actual] == list(reversed(range(200)))


@pytest.mark.parametrize(
    ("files", "in_order"),
    [
        ([[1, 2], [], [3, 5, 9]], True),
        ([[]], True),
        ([[1, 4], [3, 5]], False),
        ([[1, 3, 2, 4]], False),
        ([[1, 2], [2, 3]], False),
        ([[None], [1]], False),
    ],
)
def test_skips_sort_only_when_table_is_sorted_by_id(spark, tmp_path, files, in_order):
    (table_dir := tmp_path / "documents.parquet").mkdir()
    for file_index, ids in enumerate(files):
        rows = [
            {"doc_id": doc_id, "text": generate_text(file_index, 9)} for doc_id in ids
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA),
            table_dir / f"{file_index}.parquet",
        )
    assert is_sorted_by_id(spark.read.parquet(str(table_dir))) == in_order
    actual = sorted(
        queries.token_records(spark, str(tmp_path)).select("start", "doc_id").collect()
    )
    assert [row.doc_id for row in actual] == sorted(
        sum(files, []), key=lambda doc_id: (doc_id is None, doc_id)
    )


def test_empty_table_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), queries.tokenizer_file(), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(tmp_path), queries.tokenizer_file(), 2
        )


def test_corpus_round_trips_across_many_partitions(
    spark, small_dir, tokenizer, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, start = [], 0
    for row in sorted(
        read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*get_token_ids(tokenizer, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert has_same_rows(
        queries.token_records(spark, small_dir).drop("shard", "record").collect(),
        expected,
    )
