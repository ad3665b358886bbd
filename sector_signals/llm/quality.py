"""A quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

The unlabelled data is a mixture of positive (good) and negative (bad) text. Given the class prior, or fraction of
positives, the negative risk equals the risk on the unlabelled data minus the prior times the risk on trusted text.
The classifier minimises this unbiased risk with a non-negativity correction (Kiryo et al., 2017). The prior comes
from best-bin estimation (Garg et al., 2021).

The whole corpus serves as the unlabelled data, so every step requires a full pass over its features. Weights are
therefore initialised on a sample, after which Newton's method converges in a few steps.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    lit,
    nvl,
    shiftrightunsigned,
    stddev_pop,
    xxhash64,
    zip_with,
)

from sector_signals.llm.documents import skew_join
from sector_signals.llm.text_traits import extract_text_features
from sector_signals.scaling.bounded import collect_bounded
from sector_signals.sources.scratch import materialize, scratch_scope

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
# Floor on the standard deviation, so that standardisation does not over-amplify near-constant features.
_MIN_STDDEV = 0.04
# Failure probability of the confidence bound used to select the best bin.
_BOUND_FAILURE_PROBABILITY = 0.1
# Convergence tolerance: stop when a step's predicted risk reduction falls below this.
_MIN_IMPROVEMENT = 1e-12
_MIN_CURVATURE = 1e-9
# Round model parameters, because the last digits of a floating-point sum depend on task completion order.
_DECIMALS = 7

# Maps (margins, scores) to the loss and its first and second derivatives with respect to the margin.
LossFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over text features, with the estimated fraction of good documents in its training corpus."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1, where higher is more like the trusted documents. Null is scored as empty text."""
        return 1 / (
            1 + exp(-_margin(extract_text_features(text), self.weights, self.bias))
        )


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = 50_000
) -> QualityModel:
    """Fit a model using documents whose ``doc_id`` is in ``trusted`` as positives and all documents as unlabelled.

    At most ``sample_rows`` trusted documents are used, sampled by hash. Feature means and scales, the unlabelled risk
    and the prior are computed over all documents. Duplicate and null ids in ``trusted`` are ignored. With fewer than
    two trusted documents, training is skipped and every text scores 1. Duplicate documents count once per occurrence,
    and a very long document counts once, with features computed over its full text.
    """
    with scratch_scope():
        corpus = materialize(
            docs.select("doc_id", extract_text_features(col("text")).alias("traits"))
        )
        trusted_docs = materialize(
            skew_join(
                corpus, trusted.select("doc_id").distinct(), ["doc_id"], "left_semi"
            )
        )
        positives = _sample_features(trusted_docs, sample_rows)
        if len(positives) < 2:
            return QualityModel((), math.inf, 1.0)
        trainer = _QualityTrainer(corpus, positives.shape[1], sample_rows)
        prior = _estimate_best_bin_prior(
            corpus, positives[1::2], *trainer.ranking(positives[::2])
        )
        weights, bias = trainer.classifier(positives, prior)
    return QualityModel(tuple(weights.tolist()), bias, prior)


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.score(col("text")) >= threshold)


def non_negative_risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> list[np.ndarray]:
    """Return the gradient of the non-negative risk with respect to each example's margin, given the scores.

    False positives use the sigmoid loss, and false negatives use the logistic loss, which does not saturate.
    A negative-class risk estimate below zero can only come from overfitting, so the step then pushes it back up.
    """
    positive_grad = prior * positive * (1 - positive) / len(positive)
    unlabelled_grad = unlabelled * (1 - unlabelled) / len(unlabelled)
    if unlabelled.mean() - prior * positive.mean() < 0:
        return [positive_grad, -unlabelled_grad]
    return [prior * (positive - 1) / len(positive) - positive_grad, unlabelled_grad]


def _logistic_loss_gradients(
    positive: np.ndarray, unlabelled: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the positive-vs-unlabelled logistic loss, which ranks bad text lowest."""
    return [(positive - 1) / len(positive), unlabelled / len(unlabelled)]


class _QualityTrainer:
    """Trains on all rows of a materialized feature table, using standardised features and the last weight as bias.

    Centring is scaled by each text's evidence (its last feature), so that short texts do not look like outliers.
    """

    def __init__(self, corpus: DataFrame, width: int, sample_rows: int):
        self._corpus = corpus.select("traits")
        features = [col("traits")[index] for index in range(width)]
        self._count, *sums = corpus.agg(F.count("*"), *map(F.sum, features)).first()
        means = np.array(sums) / (sums[-1] or 1)
        stddevs = [
            stddev_pop(feature - features[-1] * mean)
            for feature, mean in zip(features, means.tolist())
        ]
        self._basis = np.eye(width)
        self._basis[-1] -= means
        self._basis /= np.maximum(list(corpus.agg(*stddevs).first()), _MIN_STDDEV)
        self._drawn = _standardize_features(
            _sample_features(corpus, sample_rows), self._basis
        )

    def ranking(self, positives: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the weights and bias that minimise the positive-vs-unlabelled logistic loss."""
        features = _standardize_features(positives, self._basis)

        def compute_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return _loss_and_derivatives(features, weights, _rejection_loss) / len(
                features
            ), self._mean_terms(weights, _acceptance_loss)

        return self._plain(
            _minimize_risk(
                compute_risks,
                _fit_initial_weights([features, self._drawn], _logistic_loss_gradients),
            )
        )

    def classifier(
        self, positives: np.ndarray, prior: float
    ) -> tuple[np.ndarray, float]:
        """Return the weights and bias that minimise the non-negative risk."""
        features = _standardize_features(positives, self._basis)

        def compute_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            scale = prior / len(features)
            neg_terms = self._mean_terms(
                weights, _sigmoid_loss
            ) - scale * _loss_and_derivatives(features, weights, _sigmoid_loss)
            return (
                scale * _loss_and_derivatives(features, weights, _rejection_loss),
                neg_terms,
            )

        initial_weights = _fit_initial_weights(
            [features, self._drawn],
            lambda p, u: non_negative_risk_gradients(p, u, prior),
        )
        return self._plain(_minimize_risk(compute_risks, initial_weights))

    def _mean_terms(self, weights: np.ndarray, loss_fn: LossFn) -> np.ndarray:
        basis = self._basis

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms = _loss_and_derivatives(
                    _standardize_features(batch["traits"].flatten().to_numpy(), basis),
                    weights,
                    loss_fn,
                )
                yield pa.record_batch({"place": np.arange(len(terms)), "term": terms})

        sums = (
            self._corpus.mapInArrow(compute_partial_sums, "place bigint, term double")
            .groupBy("place")
            .sum("term")
        )
        return (
            np.array(
                [
                    total
                    for _, total in sorted(collect_bounded(sums, "terms of the risk"))
                ]
            )
            / self._count
        )

    def _plain(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Convert fitted weights into weights and a bias for the raw, unstandardised features."""
        return (self._basis @ weights[:-1]).round(_DECIMALS), round(
            float(weights[-1]), _DECIMALS
        )


def _standardize_features(features: np.ndarray, basis: np.ndarray) -> np.ndarray:
    scaled = features.reshape(-1, len(basis)) @ basis
    return np.column_stack([scaled, np.ones(len(scaled))])


def _rejection_loss(
    margins: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.logaddexp(0, -margins), scores - 1, scores * (1 - scores)


def _acceptance_loss(
    margins: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins), scores, scores * (1 - scores)


def _sigmoid_loss(
    margins: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return scores, scores * (1 - scores), scores * (1 - scores) * (1 - 2 * scores)


def _loss_and_derivatives(
    features: np.ndarray, weights: np.ndarray, loss_fn: LossFn
) -> np.ndarray:
    """Return the total loss, gradient and Hessian as one flat array that can be summed across batches."""
    margins = features @ weights
    losses, gradients, curvatures = loss_fn(margins, (1 + np.tanh(margins / 2)) / 2)
    return np.concatenate(
        [
            [losses.sum()],
            gradients @ features,
            ((features.T * curvatures) @ features).ravel(),
        ]
    )


def _fit_initial_weights(
    datasets: list[np.ndarray],
    gradient_fn: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
) -> np.ndarray:
    """Fit initial weights with Adam on the positives and a sample of unlabelled rows."""
    weights, moment1, moment2 = np.zeros((3, datasets[0].shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        scores = [(1 + np.tanh(features @ weights / 2)) / 2 for features in datasets]
        gradient = sum(
            margin_grad @ features
            for margin_grad, features in zip(gradient_fn(*scores), datasets)
        )
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        weights -= (
            _LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
    return weights


def _minimize_risk(
    risk_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise ``positive risk + max(negative risk, 0) + weight decay`` with a damped Newton method.

    The negative risk's gradient is scaled by a ``multiplier``, so that a step stops where that risk would fall below
    zero. A step that does not reduce the objective is retried with more damping.
    """
    n_weights = len(weights)
    decay = np.append(np.full(n_weights - 1, _WEIGHT_DECAY), 0)

    def compute_objective(
        params: np.ndarray, pos_terms: np.ndarray, neg_terms: np.ndarray
    ) -> float:
        return pos_terms[0] + max(neg_terms[0], 0) + decay @ params**2 / 2

    risks, multiplier, damping = risk_fn(weights), 1.0, 0.0
    while True:
        (_, grad, hessian), (neg_risk, neg_grad, neg_hessian) = [
            (
                terms[0],
                terms[1 : n_weights + 1],
                terms[n_weights + 1 :].reshape(n_weights, n_weights),
            )
            for terms in risks
        ]
        grad = grad + decay * weights
        eigenvalues, eigenvectors = np.linalg.eigh(
            hessian + multiplier * neg_hessian + np.diag(decay)
        )
        inverse_hessian = (
            eigenvectors
            / (np.abs(eigenvalues) + damping + _MIN_CURVATURE)
            @ eigenvectors.T
        )
        pos_step = -inverse_hessian @ grad
        neg_step = -inverse_hessian @ neg_grad
        neg_reduction = -neg_grad @ neg_step or 1.0
        new_multiplier = np.clip((neg_risk + neg_grad @ pos_step) / neg_reduction, 0, 1)
        step = pos_step + new_multiplier * neg_step
        if (
            not max(neg_risk, 0) - max(neg_risk + neg_grad @ step, 0) - grad @ step
            >= _MIN_IMPROVEMENT
        ):
            return weights + step
        # Second-order correction: the surface of zero negative risk is curved, so a linear step would drift off it.
        corrected_multiplier = np.clip(
            (neg_risk + neg_grad @ pos_step + step @ neg_hessian @ step / 2)
            / neg_reduction,
            0,
            1,
        )
        trial_weights = weights + pos_step + corrected_multiplier * neg_step
        trial_risks = risk_fn(trial_weights)
        if compute_objective(trial_weights, *trial_risks) < compute_objective(
            weights, *risks
        ):
            weights, risks, multiplier, damping = (
                trial_weights,
                trial_risks,
                new_multiplier,
                damping / 4,
            )
        else:
            damping = max(4 * damping, _WEIGHT_DECAY)


def _estimate_best_bin_prior(
    corpus: DataFrame, positives: np.ndarray, weights: np.ndarray, bias: float
) -> float:
    """Estimate the class prior using best-bin estimation.

    Divides the fraction of the corpus above a margin threshold by the fraction of held-out positives above it.
    Ideally, only good text exceeds the selected threshold.
    """
    margins = positives @ weights + bias
    # Subtract an epsilon so that rounding error cannot put a document below a threshold taken from its own margin.
    thresholds = (
        np.unique(np.quantile(margins, np.linspace(0, 0.9, 91), method="lower")) - 1e-9
    )
    corpus_margins = corpus.select(
        _margin(col("traits"), weights.tolist(), bias).alias("margin")
    )
    bin_col = F.size(
        F.filter(lit(thresholds.tolist()), lambda threshold: threshold <= col("margin"))
    )
    counts = np.zeros(len(thresholds) + 1)
    for bin_index, count in collect_bounded(
        materialize(corpus_margins).groupBy(bin_col).count(), "bins"
    ):
        counts[bin_index] = count
    corpus_fractions = 1 - counts.cumsum()[:-1] / counts.sum()
    positive_fractions = (margins >= thresholds[:, None]).mean(axis=1)
    error_bound = sum(
        math.sqrt(math.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * size))
        for size in (counts.sum(), len(margins))
    )
    best_bin = np.argmin((corpus_fractions + error_bound) / positive_fractions)
    return min(1.0, float(corpus_fractions[best_bin] / positive_fractions[best_bin]))


def _margin(
    features: Column, weights: list[float] | tuple[float, ...], bias: float
) -> Column:
    terms = zip_with(
        features,
        lit(list(weights)).cast("array<double>"),
        lambda feature, weight: feature * weight,
    )
    return aggregate(terms, lit(bias), lambda acc, term: acc + nvl(term, lit(0.0)))


def _sample_features(df: DataFrame, max_rows: int) -> np.ndarray:
    """Collect all rows' features or, above ``max_rows`` rows, those of about that many with the lowest hashes."""
    sample_key = shiftrightunsigned(xxhash64("doc_id", "traits"), 11) / 2.0**53
    sampled = df.select(sample_key.alias("draw"), "traits").filter(
        col("draw") * df.count() < max_rows
    )
    return np.array(
        sampled.orderBy("draw").limit(max_rows).toArrow()["traits"].to_pylist()
    )
