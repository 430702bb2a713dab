"""Shared helpers for the document classifiers: held-out folds, bounded training samples and distributed scoring."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    octet_length,
    xxhash64,
)

from shelfcast.llm.arrays import text_batch_slices
from shelfcast.llm.words import coalesce_empty
from shelfcast.workspace import scratch_folder, stash

THRESHOLD = 0.7


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of full texts and their binary labels, limited to ``max_rows`` and ``max_bytes`` in total.

    Sampling is by a hash of ``doc_id``, so it is deterministic. Null labels and ids are
    excluded, and conflicting labels for a document resolve to 1.
    """
    sample_key = xxhash64("doc_id").alias("draw")
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", coalesce_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with scratch_folder(docs.sparkSession) as scratch:
        row_hash = xxhash64("doc_id", "text").alias("place")
        texts = stash(
            texts.select(
                row_hash, octet_length("text").alias("size"), "text", "label"
            ).distinct(),
            scratch,
        )
        selected_hashes, remaining_bytes = [], max_bytes
        for row in texts.select("place", "size").orderBy("place").take(max_rows):
            if row.size <= remaining_bytes:
                selected_hashes.append(row.place)
                remaining_bytes -= row.size
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"place": pa.array(selected_hashes, pa.int64())})
        )
        sample = (
            texts.join(broadcast(selected_df), "place", "left_semi")
            .toArrow()
            .sort_by("place")
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def score_with(model: Callable[[pa.Array], np.ndarray]) -> Column:
    """Score the ``text`` column with ``model`` in batches of a few megabytes, treating null as an empty string."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_batch_slices(texts):
                yield pa.array(model(texts[row_slice]), pa.float64())

    # Mark the UDF as nondeterministic so that a filter on the score does not evaluate the model a second time.
    return score.asNondeterministic()(coalesce_empty("text"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
