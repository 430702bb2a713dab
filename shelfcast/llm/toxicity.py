"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The features are lexicon counts and densities, the proximity of toxic words to second-person pronouns, and the
rates of uppercase, punctuation and obfuscation. They are computed from the full text and no other column.

Edge cases: a null text is scored as an empty string. Every row is scored, including duplicates, regardless of id.
If the labels contain only one class, every score equals that label; with no labels, every score is 0.5. An empty
table produces an empty result.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import text_batch_slices
from shelfcast.llm.toxic_words import Lexicon, LexiconLearner, Words
from shelfcast.llm.training import THRESHOLD, labelled_sample, score_with
from shelfcast.llm.trees import BoostedTrees, Isotonic

_FOLDS = 4
_fit_trees = partial(BoostedTrees.fit, trees=30, depth=3, rate=0.3, rising=True)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> "ToxicityModel":
        """Fit each stage on the previous stage's out-of-fold output, to match what it will see at inference time."""
        folds = np.arange(len(labels)) % _FOLDS
        learner = LexiconLearner(texts, labels, folds)
        features = np.vstack(
            [
                _extract_features(texts.filter(folds == fold), learner.lexicon(fold))
                for fold in range(_FOLDS)
            ]
        )
        fold_order = np.argsort(folds, kind="stable")
        folds, labels, oof_scores = folds[fold_order], labels[fold_order], []
        for fold in range(_FOLDS):
            oof_scores.append(
                _fit_trees(features[folds != fold], labels[folds != fold]).log_odds(
                    features[folds == fold]
                )
            )
        return cls(
            learner.lexicon(),
            _fit_trees(features, labels),
            Isotonic.fit(np.concatenate(oof_scores), labels),
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.log_odds(_extract_features(texts, self.lexicon))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 24 << 20
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on a sample of at most ``max_rows`` full texts and ``max_bytes`` in total."""
    return ToxicityModel.fit(
        *labelled_sample(docs, labels, "toxic", max_rows, max_bytes)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that it is toxic."""
    return docs.select("doc_id", score_with(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(score_with(model) < threshold)


def _extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.vstack(
        [
            Words(texts[row_slice]).features(lexicon)
            for row_slice in list(text_batch_slices(texts)) or [slice(0)]
        ]
    )
