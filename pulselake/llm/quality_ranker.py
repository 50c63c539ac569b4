"""A Bradley-Terry quality model, trained on pairwise document preferences and thresholded at a score quantile.

A document's score (``strength``) is a linear function of its text features. Document A is preferred to document B
with probability ``sigmoid(strength_a - strength_b)``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pulselake.llm.support.arrays import lengths_to_offsets
from pulselake.llm.support.batches import Texts, list_array, make_text_udf
from pulselake.llm.support.frames import (
    restore_input_columns,
    stash_input_columns,
    checkpoint_rows,
)
from pulselake.llm.text_features import text_features

MAX_PAIRS = 50_000

# Scores are clipped and quantised so that exact quantiles can be computed from a histogram of bounded size.
_BINS_PER_UNIT = 1000
_MAX_SCORE = 100


def preferences_from_labels(
    labels: DataFrame, label_col: str = "quality", max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Sample at most ``max_pairs`` pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0.

    In each of up to eight rounds, ids are hashed into buckets and each bucket pairs one id of each label. Rows with a
    null id or any other label are ignored.
    """
    n_rounds = min(8, max_pairs)
    is_positive = col("label") == 1
    is_negative = col("label") == 0
    labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    n_buckets = max(
        1,
        min(
            max_pairs // n_rounds,
            *labels.agg(count_if(is_positive), count_if(is_negative)).first(),
        ),
    )
    replicated = labels.withColumn("round", explode(sequence(lit(1), lit(n_rounds))))
    sample_hash = xxhash64("doc_id", "round")
    pairs = replicated.groupBy("round", pmod(sample_hash, lit(n_buckets))).agg(
        min_by("doc_id", when(is_positive, sample_hash)).alias("winner"),
        min_by("doc_id", when(is_negative, sample_hash)).alias("loser"),
    )
    return pairs.select("winner", "loser").dropna()


@dataclass(frozen=True)
class Ranker:
    weights: tuple[float, ...]
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = MAX_PAIRS,
        l2_penalty: float = 1e-3,
    ) -> "Ranker":
        """Fit on a sample of at most ``max_pairs`` (winner, loser) id pairs, collecting only their features.

        Pairs that reference a missing document are ignored, and one row is used per duplicate id. If no pairs remain,
        the model gives every text the same score.
        """
        pairs = checkpoint_rows(
            preferences.select("winner", "loser")
            .orderBy(xxhash64("winner", "loser"))
            .limit(max_pairs)
        )
        sampled_ids = broadcast(
            pairs.select(explode(array("winner", "loser")).alias("doc_id"))
        )
        doc_features = docs.join(sampled_ids, "doc_id", "left_semi").select(
            "doc_id", _extract_features("text").alias("features")
        )
        examples = (
            doc_features.groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )

        ids = examples["doc_id"].to_numpy()
        n_features = text_features(Texts(pa.array([""]))).shape[1]
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), n_features)
        )
        pair_ids = np.column_stack(
            [column.to_numpy() for column in pairs.dropna().toArrow().columns]
        )
        winners, losers = np.searchsorted(
            ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
        ).T
        if not len(winners):
            return cls((0.0,) * n_features, 0.0)
        scale = features.std(axis=0) + 0.01
        weights = (
            _fit_logistic_regression(
                (features[winners] - features[losers]) / scale, l2_penalty
            )
            / scale
        )
        return cls(tuple(weights.tolist()), -float(features.mean(axis=0) @ weights))

    def rate(self, docs: DataFrame) -> DataFrame:
        """Add a ``strength`` score computed solely from each document's full text.

        Null ids, duplicate ids and duplicate rows are therefore allowed. Null text is scored as empty text. Empty
        input returns no rows, and an existing ``strength`` column is overwritten.
        """

        def score_texts(texts: Texts) -> pa.Array:
            scores = np.clip(
                text_features(texts) @ self.weights + self.bias, -_MAX_SCORE, _MAX_SCORE
            )
            return pa.array(np.round(scores * _BINS_PER_UNIT) / _BINS_PER_UNIT)

        return restore_input_columns(
            stash_input_columns(
                docs, strength=make_text_udf(score_texts, "double")("text")
            ),
            strength="strength",
        )


def quantile_cutoff(scored: DataFrame, drop_fraction: float) -> float:
    """Return the score threshold with ``drop_fraction`` of the rows below it, or as close to that as ties allow."""
    if not 0 <= drop_fraction <= 1:
        raise ValueError("drop_share must be between 0 and 1")
    scores, row_counts = _histogram(scored, count("*"))
    if not len(scores):
        return 0.0
    cutoff_index = np.abs(
        lengths_to_offsets(row_counts) - drop_fraction * row_counts.sum()
    ).argmin()
    edges = np.concatenate([scores[:1] - 1, scores, scores[-1:] + 1])
    return float(edges[cutoff_index] + edges[cutoff_index + 1]) / 2


def find_best_drop_fraction(
    scored: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> float:
    """Return the fraction of all rows to drop that misclassifies the fewest labels, breaking ties by widest margin."""
    doc_labels = checkpoint_rows(
        labels.groupBy("doc_id").agg(F.min(label_col).alias("label"))
    )
    labelled = scored.select("doc_id", "strength").join(doc_labels, "doc_id", "left")
    count_exprs = (count("*"), count_if(col("label") == 1), count_if(col("label") == 0))
    scores, row_counts, positive_counts, negative_counts = _histogram(
        labelled, *count_exprs
    )
    if not negative_counts.any():
        return 0.0
    errors = lengths_to_offsets(positive_counts) - lengths_to_offsets(negative_counts)
    best_indices = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([scores[:1] - 1, scores, scores[-1:] + 1])
    midpoint = (edges[best_indices[0]] + edges[best_indices[-1] + 1]) / 2
    cutoff_index = best_indices[
        np.abs(best_indices - np.searchsorted(scores, midpoint)).argmin()
    ]
    return float(lengths_to_offsets(row_counts)[cutoff_index] / row_counts.sum())


def win_probability(strength: Column, reference_strength: float) -> Column:
    """Return the probability that a document is preferred to one with ``reference_strength``."""
    return 1 / (1 + exp(reference_strength - strength))


def _extract_features(text_col: str) -> Column:
    def compute_feature_vectors(texts: Texts) -> pa.ListArray:
        features = text_features(texts)
        return list_array(
            np.arange(len(texts) + 1) * features.shape[1], features.ravel()
        )

    return make_text_udf(compute_feature_vectors, "array<double>")(text_col)


def _fit_logistic_regression(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-differences @ weights))`` plus an L2 penalty using Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - differences.T @ error_prob / n_pairs
        hessian = (
            l2_penalty * np.eye(n_features)
            + (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return weights


def _histogram(scored: DataFrame, *count_exprs: Column) -> list[np.ndarray]:
    bins = scored.groupBy("strength").agg(*count_exprs).toArrow().sort_by("strength")
    return [column.to_numpy() for column in bins.columns]
