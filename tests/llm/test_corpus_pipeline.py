"""End-to-end tests of the pipeline stages on a corpus with injected synthetic documents."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from shelfcast.llm import tables
from shelfcast.workspace import stash
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def make_data_folder(target_dir, source_dir, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), target_dir / "documents.parquet"
    )
    for name in "labels.parquet", "benchmark.parquet":
        (target_dir / name).symlink_to(f"{source_dir}/{name}")
    return str(target_dir)


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    benchmark_text = read_table_rows(small_dir, "benchmark")[0]["text"]
    original_text = generate_text(1, 4000)
    injected_texts = [
        f"{generate_text(2, 40)} stupid idiot scum",
        original_text,
        original_text,
        f"{original_text} end",
        f"{generate_text(3, 500)} {benchmark_text}",
    ]
    rows = [
        {"doc_id": 9000 + i, "text": text, "source": "planted"}
        for i, text in enumerate(injected_texts)
    ]
    rows += [
        {"doc_id": doc_id and 8000 + doc_id % 97, "text": text}
        for doc_id, text in make_edge_case_rows()
    ]
    data_dir = make_data_folder(
        tmp_path, small_dir, read_table_rows(small_dir, "documents") + rows
    )

    stage_dfs = [with_conflicting_columns(tables.documents(spark, data_dir))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stash(stage(spark, stage_dfs[-1], data_dir)))
    _, *filtered_dfs, mixed_df, records_df = stage_dfs
    assert all(df.columns == stage_dfs[0].columns for df in (*filtered_dfs, mixed_df))
    remaining_ids = [
        sorted(row.doc_id for row in df.filter("source = 'planted'").collect())
        for df in filtered_dfs
    ]
    assert remaining_ids == [[9001, 9002, 9003, 9004], [9001, 9004], [9001]]

    file_tables = [
        pq.read_table(path.removeprefix("file://"))
        for path in sorted(mixed_df.inputFiles())
    ]
    training_order = pa.concat_tables(file_tables)["doc_id"].to_pylist()
    assert set(training_order) <= {row.doc_id for row in filtered_dfs[-1].collect()}
    assert len(training_order) > filtered_dfs[-1].count()
    assert [
        row.doc_id for row in records_df.orderBy("start").collect()
    ] == training_order


def test_handles_empty_corpus(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_data_folder(tmp_path, small_dir, [])).collect()
        == []
    )
