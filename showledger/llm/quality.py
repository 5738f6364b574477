"""A quality classifier trained on trusted texts and the unlabelled corpus, with no need for negative examples.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). For a linear model g, the logistic loss l and a fraction ``prior`` of high-quality texts, the risk is

    prior * mean_trusted l(g) + max(0, mean_unlabelled l(-g) - prior * mean_trusted l(-g))

This is the maximum of two convex functions, so a few Newton steps find the minimum, each taking one pass over the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.llm.text_features import N_FEATURES
from showledger.storage.scratch import materialize_with_metrics, scratch_scope

_N_WEIGHTS = 1 + N_FEATURES
_SCORE_BINS = 1000
# Ridge multiplier for the initial ranking model, since overfitting the trusted texts biases the estimated prior low.
_RANKING_RIDGE_FACTOR = 30
# Training stops when the predicted decrease in risk falls below this value.
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of text quality.

    ``weights`` holds the intercept, then one weight per feature. ``prior`` is the estimated high-quality fraction.
    """

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability that a text is high quality, given its ``text_features``, or 0 if null or blank."""
        products = F.zip_with(
            features,
            F.lit(list(self.weights[1:])),
            lambda value, weight: value * weight,
        )
        margin = F.aggregate(products, F.lit(self.weights[0]), lambda acc, x: acc + x)
        return F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))


@dataclass(frozen=True)
class _TaylorExpansion:
    """A second-order approximation of a function of the weights around one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    ridge: float | None = None,
) -> QualityModel:
    """Fit the model on all rows of both DataFrames, which need a ``features`` column produced by ``text_features``.

    ``unlabelled`` is the unfiltered corpus, including its high-quality texts. If ``prior`` is not given, an initial
    model ranks the texts, and the prior is estimated from how many unlabelled texts rank among the trusted ones. The
    default ``ridge`` penalty is stronger when there are fewer trusted texts.

    Rows with null features are dropped, and duplicate rows are kept. If that leaves either input empty, the model
    scores every text 0.5.
    """
    train_df = trusted.selectExpr("features", "true AS trusted").union(
        unlabelled.selectExpr("features", "false")
    )
    with scratch_scope():
        train_df, counts = materialize_with_metrics(
            train_df.filter("features IS NOT NULL"),
            trusted=F.count_if("trusted"),
            unlabelled=F.count_if(~F.col("trusted")),
        )
        model = QualityModel((0.0,) * _N_WEIGHTS, 0.5)
        if not counts["trusted"] or not counts["unlabelled"]:
            return model
        ridge = ridge or 1e-4 + 0.1 / counts["trusted"]
        if prior is None:
            model = _minimise_risk(train_df, model, ridge * _RANKING_RIDGE_FACTOR)
            prior = _estimate_prior(train_df, model)
        return _minimise_risk(train_df, QualityModel(model.weights, prior), ridge)


def _estimate_prior(train_df: DataFrame, model: QualityModel) -> float:
    """Estimate the class prior using best-bin estimation (Garg et al., 2021).

    The estimate is the fraction of unlabelled texts above a score threshold divided by that of trusted texts.
    Overestimating the prior forces false positives, while underestimating it only lowers all scores slightly, so the
    estimate is reduced by two standard errors.
    """
    counts = np.zeros((2, _SCORE_BINS + 1))
    score_bin = F.floor(model.score(F.col("features")) * _SCORE_BINS)
    for is_trusted, bin_idx, count in (
        train_df.groupBy("trusted", score_bin).count().collect()
    ):
        counts[int(is_trusted), bin_idx] = count
    tail_counts = np.cumsum(counts[:, ::-1], axis=1)
    tail_counts, totals = (
        tail_counts[:, (tail_counts > 0).all(axis=0)],
        tail_counts[:, -1:],
    )
    unlabelled_rate, trusted_rate = tail_counts / totals
    best_bin = np.argmin((unlabelled_rate + np.sum(1 / np.sqrt(totals))) / trusted_rate)
    relative_error = np.sqrt(
        np.sum(
            (1 - tail_counts[:, best_bin] / (totals[:, 0] + 1))
            / tail_counts[:, best_bin]
        )
    )
    return float(
        np.clip(
            unlabelled_rate[best_bin]
            / trusted_rate[best_bin]
            * (1 - 2 * relative_error),
            0.01,
            0.99,
        )
    )


def _minimise_risk(
    train_df: DataFrame, initial_model: QualityModel, ridge: float
) -> QualityModel:
    weights = np.array(initial_model.weights)
    branches = _compute_risk_branches(train_df, weights, initial_model.prior, ridge)
    step, predicted_decrease = _newton_step(*branches)
    while predicted_decrease > _CONVERGENCE_TOLERANCE:
        trial = _compute_risk_branches(
            train_df, weights + step, initial_model.prior, ridge
        )
        if (
            max(branch.value for branch in trial)
            <= max(branch.value for branch in branches) - predicted_decrease / 100
        ):
            weights, branches = weights + step, trial
            step, predicted_decrease = _newton_step(*branches)
        else:
            step = step / 2
            predicted_decrease = predicted_decrease / 2
    return QualityModel(tuple(weights.tolist()), initial_model.prior)


def _newton_step(
    clamped: _TaylorExpansion, unbiased: _TaylorExpansion
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two functions, and the predicted decrease.

    This is the Newton step for their worst-case convex combination.
    """
    value_diff = clamped.value - unbiased.value
    grad_diff = clamped.gradient - unbiased.gradient
    alpha = 0.5
    # The combined Hessian and the mixing weight alpha depend on each other. Any such Hessian gives a descent direction.
    for _ in range(3):
        inv_hessian = np.linalg.inv(
            alpha * clamped.hessian + (1 - alpha) * unbiased.hessian
        )
        alpha = np.clip(
            (value_diff - grad_diff @ inv_hessian @ unbiased.gradient)
            / max(grad_diff @ inv_hessian @ grad_diff, 1e-30),
            0,
            1,
        )
    gradient = unbiased.gradient + alpha * grad_diff
    step = -inv_hessian @ gradient
    return step, max(value_diff, 0) - alpha * value_diff - gradient @ step / 2


def _compute_risk_branches(
    train_df: DataFrame, weights: np.ndarray, prior: float, ridge: float
) -> tuple[_TaylorExpansion, _TaylorExpansion]:
    """Compute the ridge-penalised risk with and without its negative-class term clamped to zero."""

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 2 + _N_WEIGHTS + _N_WEIGHTS**2))
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
            inputs = np.column_stack((np.ones(len(features)), features))
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            sums += [
                _logistic_loss_stats(subset, weights)
                for subset in (
                    -inputs[is_trusted],
                    inputs[is_trusted],
                    inputs[~is_trusted],
                )
            ]
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    totals = (
        train_df.mapInArrow(sum_losses, "place bigint, total double")
        .groupBy("place")
        .sum("total")
        .collect()
    )
    sums = np.array([total for _, total in sorted(totals)]).reshape(3, -1)
    trusted_pos_loss, trusted_neg_loss, unlabelled_neg_loss = sums[:, 1:] / sums[:, :1]

    def add_ridge_penalty(loss_stats: np.ndarray) -> _TaylorExpansion:
        value, gradient, hessian = np.split(loss_stats, [1, 1 + _N_WEIGHTS])
        return _TaylorExpansion(
            value[0] + ridge * weights @ weights / 2,
            gradient + ridge * weights,
            hessian.reshape(_N_WEIGHTS, -1) + ridge * np.eye(_N_WEIGHTS),
        )

    clamped = prior * trusted_pos_loss
    return add_ridge_penalty(clamped), add_ridge_penalty(
        clamped + unlabelled_neg_loss - prior * trusted_neg_loss
    )


def _logistic_loss_stats(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a flat array of the row count, the sum of log(1 + exp(margin)), and that sum's gradient and Hessian."""
    margins = inputs @ weights
    losses = np.logaddexp(0, margins)
    probabilities = np.exp(margins - losses)
    hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs
    return np.concatenate(
        ([len(inputs), losses.sum()], probabilities @ inputs, hessian.ravel())
    )
