"""Class-balanced logistic regression and support-vector classifiers, fitted by MLlib.

Both minimize half the squared L2 norm of the coefficients plus ``C`` times the weighted sum of the
losses. Features are not standardized, and the intercept is not regularized.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, lit

from foldspar.functions.matrices import as_list_array, as_matrix, sigmoid
from foldspar.learners.examples import Examples, FitSpec, Model, require_positive
from foldspar.session import run_concurrently, ship_package

# MLlib caches its own copy of the training data for each fit.
_MAX_CONCURRENT_FITS = 4


@dataclass(frozen=True)
class LogisticParams:
    C: float = 1.0

    def __post_init__(self) -> None:
        require_positive(self, "C")


@dataclass(frozen=True)
class SvmParams:
    """SVM hyperparameters.

    The RBF kernel ``exp(-gamma * squared distance)`` is approximated with random Fourier features;
    ``frequencies`` is the number of frequencies to sample.
    """

    C: float = 1.0
    gamma: float = 0.001
    frequencies: int = 256

    def __post_init__(self) -> None:
        require_positive(self, "C", "gamma", "frequencies")


@dataclass(frozen=True)
class LinearModel(Model):
    coefficients: np.ndarray
    intercept: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.einsum("rf,f->r", x, self.coefficients) + self.intercept

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))


@dataclass(frozen=True)
class RbfSvm(Model):
    """An SVM with an approximate RBF kernel.

    Its probability is the sigmoid of the margin, which is suitable for ranking but not calibrated.
    """

    frequencies: np.ndarray
    plane: LinearModel

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.plane.margin(fourier_features(x, self.frequencies))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))


def fit_logistic(examples: Examples, fits: Sequence[FitSpec]) -> list[LinearModel]:
    def fit_one(fit: FitSpec) -> LinearModel:
        params = LogisticParams(**fit.params)
        estimator = LogisticRegression(family="binomial", maxIter=1000, tol=1e-9)
        return _fit_linear_model(estimator, examples, fit, params.C, col("features"))

    return run_concurrently(
        examples.frame.sparkSession, fit_one, fits, _MAX_CONCURRENT_FITS
    )


def fit_svms(examples: Examples, fits: Sequence[FitSpec]) -> list[RbfSvm]:
    """Fit linear SVMs on random Fourier features to avoid computing the pairwise kernel matrix."""
    ship_package(examples.frame.sparkSession)

    def fit_one(fit: FitSpec) -> RbfSvm:
        params = SvmParams(**fit.params)
        frequencies = random_frequencies(
            examples.width, params.frequencies, params.gamma, fit.seed
        )
        fourier_udf = arrow_udf(
            lambda x: as_list_array(fourier_features(as_matrix(x), frequencies)),
            "array<double>",
        )
        linear_model = _fit_linear_model(
            LinearSVC(), examples, fit, params.C, fourier_udf("features")
        )
        return RbfSvm(frequencies, linear_model)

    return run_concurrently(
        examples.frame.sparkSession, fit_one, fits, _MAX_CONCURRENT_FITS
    )


def random_frequencies(width: int, count: int, gamma: float, seed: int) -> np.ndarray:
    """Sample frequencies for orthogonal random features (Yu et al., 2016).

    These give a lower-variance kernel estimate than independently sampled frequencies.
    """
    rng = np.random.default_rng(seed)
    blocks = rng.normal(size=(math.ceil(count / width), width, min(width, count)))
    rotations = np.linalg.qr(blocks).Q
    return np.hstack(rotations)[:, :count] * np.sqrt(
        2 * gamma * rng.chisquare(width, count)
    )


def fourier_features(x: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Map rows to Fourier features whose dot products approximate the RBF kernel."""
    phases = x @ frequencies
    return np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(frequencies.shape[1])


def _fit_linear_model(
    estimator: LogisticRegression | LinearSVC,
    examples: Examples,
    fit: FitSpec,
    c: float,
    features: Column,
) -> LinearModel:
    class_weights = lit(examples.balanced_weights(fit.held_fold).tolist())
    train_df = examples.frame.filter(col("fold") != fit.held_fold).select(
        "label",
        class_weights[col("label")].alias("weight"),
        array_to_vector(features).alias("features"),
    )
    reg_param = 1 / (c * float(examples.class_counts(fit.held_fold).sum()))
    estimator.setParams(regParam=reg_param, standardization=False, weightCol="weight")
    model = estimator.fit(train_df)
    return LinearModel(model.coefficients.toArray(), model.intercept)
