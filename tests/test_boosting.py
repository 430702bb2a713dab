"""Test batched gradient boosting against a reference implementation with exhaustive split search."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from shelfcast.models import boosting
from shelfcast.models.boosting import fit
from shelfcast.models.series_batches import rebatch_by_series
from shelfcast.settings import BoostingSettings


def make_single_series_ids(rows):
    return np.zeros(len(rows), int)


def generate_noisy_rows(seed, num_rows):
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.integers(7, size=num_rows), rng.normal(size=num_rows), np.ones(num_rows)]
    )
    return features, 5 * (features[:, 0] > 4) + features[:, 1] + rng.normal(
        size=num_rows
    )


def fit_reference_tree(features, residuals, depth, min_leaf_rows):
    """Fit a greedy regression tree by exhaustive split search and return its fitted values."""
    splits = np.array(
        [column <= value for column in features.T for value in np.unique(column)]
    )
    splits = splits[
        np.minimum(splits.sum(axis=1), (~splits).sum(axis=1)) >= min_leaf_rows
    ]
    fitted = np.full(len(residuals), residuals.mean())
    if depth and len(splits):
        left_mask = splits[
            sum(
                (masks @ residuals) ** 2 / masks.sum(axis=1)
                for masks in (splits, ~splits)
            ).argmax()
        ]
        for mask in left_mask, ~left_mask:
            fitted[mask] = fit_reference_tree(
                features[mask], residuals[mask], depth - 1, min_leaf_rows
            )
    return fitted


@pytest.mark.parametrize(
    "settings",
    [
        BoostingSettings(),
        BoostingSettings(8, 1, 0.3),
        BoostingSettings(8, 4, 0.3, min_leaf_rows=6),
    ],
)
def test_splits_are_exact_for_high_cardinality_features(settings):
    features, labels = generate_noisy_rows(settings.depth, 400)
    expected = np.full(len(labels), labels.mean())
    for _ in range(settings.trees):
        tree_predictions = fit_reference_tree(
            features, labels - expected, settings.depth, settings.min_leaf_rows
        )
        expected += settings.learning_rate * tree_predictions
    model, _ = fit(features, labels, make_single_series_ids(labels), settings)
    np.testing.assert_allclose(
        model.predict(features, make_single_series_ids(labels)), expected, atol=1e-6
    )


def test_threshold_is_midpoint_of_values_within_node():
    features = np.array([[0, 1], [0, 9], [1, 2], [1, 3], [1, 10]], float)
    model, _ = fit(
        features,
        np.array([0, 4, 50, 50, 50.0]),
        make_single_series_ids(features),
        BoostingSettings(1, 2, 1),
    )
    assert model.thresholds.tolist() == [[[0.5, 5, np.inf]]]


def test_model_is_independent_of_other_series_in_batch():
    datasets = [
        generate_noisy_rows(seed, num_rows)
        for seed, num_rows in enumerate([50, 400, 1, 90])
    ]
    series_ids = np.arange(len(datasets)).repeat(
        [len(labels) for _, labels in datasets]
    )
    batched_model, _ = fit(
        *map(np.concatenate, zip(*datasets)), series_ids, BoostingSettings()
    )
    for series_id, (features, labels) in enumerate(datasets):
        single_model, _ = fit(
            features, labels, make_single_series_ids(labels), BoostingSettings()
        )
        assert np.array_equal(
            single_model.predict(features, make_single_series_ids(labels)),
            batched_model.predict(features, make_single_series_ids(labels) + series_id),
        )


def test_constant_labels_are_predicted_exactly():
    features, _ = generate_noisy_rows(0, 47)
    model, gains = fit(
        features, np.full(47, 0.1), make_single_series_ids(features), BoostingSettings()
    )
    assert (
        set(model.predict(features * 9, make_single_series_ids(features))) == {0.1}
        and not gains.any()
    )


def test_training_error_decreases_by_reported_split_gains():
    features, labels = generate_noisy_rows(1, 300)
    model, gains = fit(
        features,
        labels,
        make_single_series_ids(labels),
        BoostingSettings(trees=20, learning_rate=1),
    )
    errors = [
        (
            (
                model.predict(features, make_single_series_ids(labels), num_trees)
                - labels
            )
            ** 2
        ).sum()
        for num_trees in range(1, 21)
    ]
    assert errors == sorted(errors, reverse=True)
    assert gains.sum() == pytest.approx(labels.var() * len(labels) - errors[-1])
    assert gains[0, 0] > gains[0, 1] > gains[0, 2] == 0


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_series_are_never_split_across_batches(batch_rows):
    pdf = pd.DataFrame({"key": np.repeat(list("abcde"), [1, 20, 3, 3, 6])})
    batches = list(
        rebatch_by_series(
            (pdf[start : start + 4] for start in range(0, len(pdf), 4)),
            ["key"],
            batch_rows,
        )
    )
    assert list(pd.concat(batches)["key"]) == list(pdf["key"])
    assert [key for batch in batches for key in batch["key"].unique()] == list("abcde")
    assert all(
        list(batch["series"]) == list(pd.factorize(batch["key"])[0])
        for batch in batches
    )


def test_many_series_are_fitted_in_bounded_chunks_and_match_individual_fits(
    monkeypatch,
):
    datasets = [generate_noisy_rows(seed, 1 + seed * 37 % 500) for seed in range(400)]
    settings = BoostingSettings(trees=3)
    series_ids = np.arange(len(datasets)).repeat(
        [len(labels) for _, labels in datasets]
    )
    original_grow_tree = boosting._grow_tree
    chunk_sizes = []

    def capture_chunk_size(rows, row_stats, *args):
        chunk_sizes.append(row_stats.size)
        return original_grow_tree(rows, row_stats, *args)

    monkeypatch.setattr(boosting, "_grow_tree", capture_chunk_size)
    batched_model, batched_gains = fit(
        *map(np.concatenate, zip(*datasets)), series_ids, settings
    )
    assert max(chunk_sizes) <= 40_000 and sum(chunk_sizes) < 1.4 * settings.trees * len(
        series_ids
    )
    for series_id, (features, labels) in enumerate(datasets):
        single_model, single_gains = fit(
            features, labels, make_single_series_ids(labels), settings
        )
        assert np.array_equal(single_gains[0], batched_gains[series_id])
        for name in "split_features", "thresholds", "leaf_values":
            assert np.array_equal(
                getattr(single_model, name)[0], getattr(batched_model, name)[series_id]
            )


def test_predict_peak_memory_is_bounded():
    features, labels = generate_noisy_rows(0, 100)
    model, _ = fit(features, labels, make_single_series_ids(labels), BoostingSettings())
    tiled_features = np.tile(features, (200, 1))
    tracemalloc.start()
    predictions = model.predict(tiled_features, make_single_series_ids(tiled_features))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(
        predictions,
        np.tile(model.predict(features, make_single_series_ids(labels)), 200),
    )
    assert peak_bytes < 10_000_000
