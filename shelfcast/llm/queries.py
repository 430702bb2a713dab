"""Predefined corpus queries and their settings. Each query takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    length,
    lit,
    sha2,
    size,
)

from shelfcast.llm import tables
from shelfcast.llm.chat import format_conversations
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.fingerprints import fingerprint_documents, with_neighbour_count
from shelfcast.llm.html_text import fit_extractor, extract_main_text
from shelfcast.llm.license_templates import standard_templates
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.mixing import Curriculum, plan_mix
from shelfcast.llm.near_duplicates import near_duplicate_groups
from shelfcast.llm.quality import fit_quality, score_quality
from shelfcast.llm.simhash import as_hex
from shelfcast.llm.token_files import (
    is_sorted_by_id,
    read_token_files,
    write_token_files,
)
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from shelfcast.llm.training import THRESHOLD, is_in_fold
from shelfcast.workspace import new_run_folder, stash

END_ID = 2

# Held-out fold for each classifier, as (fold index, number of folds).
QUALITY_HELD_OUT = (2, 4)
TOXICITY_HELD_OUT = (1, 3)

# Mean weights are 3, 1 and 2. The first schedule peaks early, the second late and the third mid-training.
CURRICULUM = Curriculum(
    cycle=((4, 3, 2), (0.5, 1, 1.5), (1.5, 2.5, 1.5)), budget=1.5, max_epochs=2
)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path to the standard vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = tables.labels(spark, data_dir).filter(
        ~is_in_fold(*TOXICITY_HELD_OUT)
    )
    return fit_toxicity(tables.documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability and whether it was held out of training."""
    scores = score_toxicity(
        tables.documents(spark, data_dir), standard_toxicity_model(spark, data_dir)
    )
    return _with_predictions(scores, is_in_fold(*TOXICITY_HELD_OUT))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out of training."""
    docs = tables.documents(spark, data_dir)
    is_held_out = is_in_fold(*QUALITY_HELD_OUT)
    network = fit_quality(docs, tables.labels(spark, data_dir).filter(~is_held_out))
    return _with_predictions(score_quality(docs, network), is_held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = tables.pages(spark, data_dir)
    texts = pages.select(
        "page_id", "url", extract_main_text("html", fit_extractor(pages)).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, comma-separated, and the highest containment score."""
    return scan_licenses(
        tables.documents(spark, data_dir), standard_templates()
    ).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        coalesce(array_max("containments"), lit(0.0)).alias("containment"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    contamination = find_contamination(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records sorted by id, then read back each document's location and checksum."""
    docs = tables.documents(spark, data_dir)
    output_dir = new_run_folder(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        tokenizer_file(),
        END_ID,
        order=None if is_sorted_by_id(docs) else ["doc_id"],
    )
    return read_token_files(spark, output_dir, with_ids=False)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation with the standard chat template, including turn spans and loss mask spans."""
    return format_conversations(tables.conversations(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weighted SimHash and the number of other fingerprints within Hamming distance 3."""
    fingerprints = with_neighbour_count(
        stash(fingerprint_documents(tables.documents(spark, data_dir)))
    )
    return fingerprints.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "n_close"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return near_duplicate_groups(tables.documents(spark, data_dir)).withColumn(
        "fingerprint", as_hex("fingerprint")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document by the standard curriculum, in training order."""
    plan = plan_mix(tables.documents(spark, data_dir), CURRICULUM)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


QUERIES = (
    toxicity_scores,
    quality_scores,
    page_texts,
    license_scan,
    benchmark_contamination,
    token_records,
    formatted_conversations,
    document_fingerprints,
    simhash_groups,
    curriculum_mix,
)


def _with_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
