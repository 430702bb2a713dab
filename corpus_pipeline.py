"""Corpus pipeline: filter out toxic, duplicate and contaminated documents, mix sources, and write token files.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last preserves the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import tables
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.mixing import mix_documents
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.queries import (
    CURRICULUM,
    END_ID,
    standard_toxicity_model,
    tokenizer_file,
)
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.workspace import new_run_folder, stash


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, standard_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the standard curriculum, sorted by training position."""
    return mix_documents(docs, CURRICULUM)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token records in the stored order of ``docs``, and read them back without the token IDs."""
    output_dir = new_run_folder(spark, "tokens")
    write_token_files(docs, output_dir, tokenizer_file(), END_ID, order=None)
    return read_token_files(spark, output_dir, with_ids=False)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_records", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs
