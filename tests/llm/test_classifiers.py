"""Tests for the quality and toxicity models: components against reference implementations, and held-out accuracy."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.quality import (
    CHUNK_BYTES,
    OVERLAP_BYTES,
    ByteNetwork,
    chunk_texts,
    fit_quality,
    score_quality,
)
from shelfcast.llm.toxic_words import Lexicon, Words
from shelfcast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from shelfcast.llm.training import labelled_sample
from shelfcast.llm.trees import BoostedTrees, Isotonic
from tests.llm.corpus import (
    documents,
    make_df,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
    read_table_rows,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())


def test_decision_stump_selects_highest_gain_split():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(600, 3))
    labels = 1 * (features[:, 1] + rng.normal(size=600) > 0.4)
    model = BoostedTrees.fit(features, labels, trees=1, depth=1, rate=1)
    prior_prob = 1 / (1 + np.exp(-model.prior))

    def compute_gain(left_mask):
        masks = left_mask, ~left_mask
        return sum(
            (labels[mask] - prior_prob).sum() ** 2
            / (mask.sum() * prior_prob * (1 - prior_prob) + 1)
            for mask in masks
        )

    best_gain = max(
        compute_gain(column <= value) for column in features.T for value in column
    )
    assert compute_gain(
        features[:, model.features[0, 0]] <= model.thresholds[0, 0]
    ) == pytest.approx(best_gain)


def test_trees_learn_interaction_and_monotonic_trees_ignore_decreasing_feature():
    features = np.random.default_rng(1).random((2000, 2))
    labels = 1 * ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6))
    model = BoostedTrees.fit(
        features[:1000], labels[:1000], trees=20, depth=3, rate=0.5
    )
    assert ((model.log_odds(features[1000:]) > 0) == labels[1000:]).mean() > 0.98
    monotonic_model = BoostedTrees.fit(
        features[:, :1],
        1 * (features[:, 0] < 0.5),
        trees=5,
        depth=2,
        rate=0.5,
        rising=True,
    )
    assert np.ptp(monotonic_model.log_odds(features[:, :1].copy())) == 0


def test_isotonic_calibration_pools_adjacent_violators():
    calibrate = Isotonic.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibrate(np.array([0, 1, 1.5, 2, 3, 4, 5, 9])) == pytest.approx(
        [0, 0, 0.25, 0.5, 0.5, 0.5, 1, 1]
    )


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES - OVERLAP_BYTES, 256]
)
def test_chunks_overlap_and_cover_every_byte(size):
    chunks, bounds = chunk_texts(pa.array([b"x", bytes(range(size)), None]))
    byte_sets = [set(chunk[chunk < 256]) for chunk in chunks[bounds[1] : bounds[2]]]
    assert set.union(*byte_sets) == set(range(size))
    assert all(
        len(left & right) >= OVERLAP_BYTES
        for left, right in zip(byte_sets, byte_sets[1:])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in ByteNetwork.initial(rng))
    )
    texts = pa.array([generate_text(1, 90), "", generate_text(2, 30)])
    labels = np.array([1, 0, 0])
    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_probs = [
            network._replace(**{name: getattr(network, name) + sign * step})(texts)
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            -np.log(np.where(labels, probs, 1 - probs)).mean()
            for probs in perturbed_probs
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_quality_score_detects_trailing_noise_and_is_batch_independent():
    labels = np.arange(60) % 2
    texts = [
        generate_text(seed, 5 + 3 * seed).replace(" ", " " if label else "$$$ ")
        for seed, label in enumerate(labels)
    ]
    network = ByteNetwork.fit(pa.array(texts), labels, steps=60)
    clean_text = generate_text(0, 20_000)
    clean_score, noisy_score = network(
        pa.array([clean_text, clean_text + texts[0] * 9000])
    )
    assert noisy_score < 0.3 and clean_score > 0.7
    assert network(pa.array(texts)).tolist() == [
        network(pa.array([text]))[0] for text in texts
    ]


def test_normalizes_obfuscated_words():
    # The insults in this file are synthetic test data.
    assert Words(pa.array(["1D10T “stuuupid” $cum$$$ good ÉTÉ"])).forms.to_pylist()[
        ::3
    ] == ["idiot", "good"]
    words = Words(
        pa.array(["1D10T, “stuuupid” moron$$$", "idiom", None, "zorblat zorb"])
    )
    assert words.features(Lexicon(stems=("zorb",)))[:, 1].tolist() == [3, 0, 0, 1]


def test_learns_insult_that_is_toxic_only_near_second_person_pronoun():
    def make_text(seed):
        gap = 1 if seed % 4 == 1 else 30
        return f"{generate_text(seed, 50 - gap)} you {generate_text(seed + 999, gap)} trash {generate_text(seed, seed % 50)}"

    model = ToxicityModel.fit(
        pa.array([make_text(seed) for seed in range(0, 600, 3)]),
        1 * (np.arange(0, 600, 3) % 4 == 1),
    )
    assert list(
        model(pa.array([make_text(1001), make_text(1002), "you", "trash"])) >= 0.7
    ) == [True, False, False, False]


def test_learns_unknown_slang_and_detects_it_at_end_of_long_text():
    labels = 1 * (np.arange(300) % 7 == 0)
    texts = [
        generate_text(n, 20 + n)
        + f" zorb{generate_text(n, 1)} zorb{generate_text(n + 1, 1)}" * labels[n]
        for n in range(300)
    ]
    model = ToxicityModel.fit(pa.array(texts), labels)
    long_text = generate_text(0, 50_000)
    assert list(
        model(pa.array([long_text + " zorbwu" * 900, long_text, "", None])) >= 0.7
    ) == [True, False, False, False]


def test_labelled_sample_respects_limits_and_resolves_edge_case_labels(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    label_rows = [
        (1, 0, 0),
        (4, 0, 1),
        (4, 0, 0),
        (5, 0, None),
        (6, 0, 0),
        (None, 0, 1),
        (99, 0, 1),
        (2**63 - 1, 0, 1),
    ]
    texts, toxic_labels = labelled_sample(
        docs_df, make_labels_df(spark, label_rows), "toxic", max_rows=10, max_bytes=1000
    )
    assert has_same_rows(
        zip(texts.to_pylist(), toxic_labels.tolist()),
        [("", 0), ("one", 1), (generate_text(6, 40), 0)],
    )
    assert (
        len(
            labelled_sample(
                docs_df,
                make_labels_df(spark, label_rows),
                "toxic",
                max_rows=2,
                max_bytes=1 << 20,
            )[0]
        )
        == 2
    )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_scores_default_to_one_half_without_labels(spark, fit, score):
    model = fit(documents(spark, []), make_labels_df(spark, []))
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert has_same_rows(
        score(docs_df, model).collect(),
        [(doc_id, 0.5) for doc_id, _ in make_edge_case_rows()],
    )
    assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_give_constant_predictions(label):
    texts = pa.array([generate_text(seed, 9) for seed in range(8)])
    labels = np.full(8, label)
    assert set(ToxicityModel.fit(texts, labels)(texts)) == {label}
    assert ByteNetwork.fit(texts, labels)(texts) == pytest.approx(0.1 + 0.8 * label)


def test_drops_toxic_rows_and_leaves_others_unchanged(spark, small_dir):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*make_edge_case_rows(), (50, "kalo stupid mira idiot tesu loser")]
        )
    )
    filtered_df = drop_toxic(docs_df, queries.standard_toxicity_model(spark, small_dir))
    assert has_same_rows(
        filtered_df.collect(), [row for row in docs_df.collect() if row.doc_id != 50]
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 1, 3),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label, fold, folds
):
    labels_pdf = pd.DataFrame(read_table_rows(medium_dir, "labels"))
    labels_pdf["unseen"] = [
        zlib.crc32(str(doc_id).encode()) % folds == fold
        for doc_id in labels_pdf["doc_id"]
    ]
    # Invert the held-out labels given to the query, so leaking them into training would fail the accuracy check.
    labels_pdf.assign(
        **{label: labels_pdf[label] ^ labels_pdf["unseen"].astype(int)}
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scores_pdf = query(spark, str(tmp_path)).toPandas()
    assert (
        len(scores_pdf) == len(read_table_rows(medium_dir, "documents"))
        and scores_pdf["score"].between(0, 1).all()
    )
    assert (scores_pdf["predicted"] == (scores_pdf["score"] >= 0.7)).all()
    eval_pdf = scores_pdf.merge(labels_pdf)
    assert (eval_pdf["held_out"] == eval_pdf["unseen"]).all()
    eval_pdf = eval_pdf[eval_pdf["held_out"]]
    assert (
        (eval_pdf["predicted"] == eval_pdf[label]).groupby(eval_pdf[label]).mean()
        > 0.85
    ).all()
