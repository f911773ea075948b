"""Cross-validation and hyperparameter search within a model family."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, expr, lit, rank, stddev_pop

from foldspar.functions.scores import label_metric, predicted_label
from foldspar.learners import scoring
from foldspar.learners.examples import NO_FOLD, Examples, FitSpec, Model, fit_models
from foldspar.learners.families import FAMILIES
from foldspar.operators import evaluation, splits
from foldspar.operators.joins import union_all
from foldspar.session import run_concurrently, create_local_dataframe
from foldspar.storage import materialize

FOLD_SEED = 1001

# Round mean scores so that floating-point summation order cannot break a tie.
_MEAN_DECIMALS = 13


@dataclass(frozen=True)
class Candidate:
    """A model family and a set of hyperparameter values."""

    family: str
    params: Mapping[str, Any]
    seed: int = 0

    @property
    def params_json(self) -> str:
        return json.dumps(dict(self.params), sort_keys=True)

    def fit(self, examples: Examples, held_fold: int = NO_FOLD) -> Model:
        """Fit a model on the examples outside ``held_fold``, or on all examples by default."""
        spec = FitSpec(self.params, held_fold, self.seed)
        return fit_models(FAMILIES[self.family].learner, examples, [spec])[0]


@dataclass(frozen=True)
class SearchResult:
    """The result of a hyperparameter search for one model family.

    ``results`` has a row per ``candidate`` and ``fold``: the confusion counts, the fold's
    ``score``, and the candidate's ``params``, ``mean_score``, ``std_score`` and ``score_rank``.
    It also includes ``auc`` and ``gini`` if AUC was computed.
    """

    results: DataFrame
    best: Candidate
    best_score: float
    fold_models: dict[int, Model]
    seconds: float

    def out_of_fold(self, examples: Examples) -> DataFrame:
        """Return the examples with the best candidate's out-of-fold ``score``."""
        models = {fold: [model] for fold, model in self.fold_models.items()}
        scores = scoring.predict_out_of_fold(examples.frame.sparkSession, models)
        return examples.frame.withColumn("score", scores[0]).drop("features")


def assign_stratified_folds(
    examples: Examples, folds: int, seed: int = FOLD_SEED
) -> Examples:
    """Assign the examples to shuffled folds, stratified by label."""
    return examples.refolded(
        lambda df: splits.assign_shuffled_folds(df, "key", "label", folds, seed)
    )


def search(
    examples: Examples,
    candidates: Sequence[Candidate],
    metric: str,
    with_auc: bool = False,
) -> SearchResult:
    """Cross-validate one family's candidates on the examples' folds; ties go to the first listed."""
    start_time = time.perf_counter()
    spark = examples.frame.sparkSession
    folds = examples.folds
    (family,) = {candidate.family for candidate in candidates}
    specs = [FitSpec(c.params, fold, c.seed) for c in candidates for fold in folds]
    fitted_models = fit_models(FAMILIES[family].learner, examples, specs)
    models = {fold: fitted_models[i :: len(folds)] for i, fold in enumerate(folds)}

    metrics_df = _evaluate_folds(
        scoring.score_candidates(examples, models), metric, with_auc
    )
    rows = [
        (i, family, candidate.params_json) for i, candidate in enumerate(candidates)
    ]
    candidates_df = create_local_dataframe(
        spark, rows, "candidate int, family string, params string"
    )
    candidate_window = Window.partitionBy("family", "candidate")
    rank_window = Window.partitionBy("family", "fold").orderBy(desc("mean_score"))
    mean_score = F.round(avg("score").over(candidate_window), _MEAN_DECIMALS)
    results_df = materialize(
        candidates_df.join(metrics_df, "candidate")
        .repartition("family")
        .withColumn("mean_score", coalesce(mean_score, lit(0.0)))
        .withColumn("std_score", stddev_pop("score").over(candidate_window))
        .withColumn("score_rank", rank().over(rank_window))
    )
    best_row = results_df.orderBy("score_rank", "candidate").first()
    return SearchResult(
        results_df,
        candidates[best_row.candidate],
        best_row.mean_score,
        {fold: fold_models[best_row.candidate] for fold, fold_models in models.items()},
        time.perf_counter() - start_time,
    )


def fold_accuracies(classifier: Candidate | Estimator, examples: Examples) -> DataFrame:
    """Return per-fold accuracy with its mean and ``spread`` (two standard deviations).

    ``classifier`` is a ``Candidate`` or an MLlib estimator predicting ``label`` from ``features``.
    """
    if isinstance(classifier, Candidate):
        counts_df = search(examples, [classifier], "accuracy").results
    else:
        counts_df = evaluation.confusion_counts(
            _cross_val_predict(classifier, examples), ["fold"]
        )
    global_window = Window.partitionBy(lit(0))
    return (
        counts_df.select(
            "fold",
            expr("tp + fp + fn + tn").alias("row_count"),
            expr("tp + tn").alias("correct_count"),
            label_metric("accuracy").alias("accuracy"),
        )
        .withColumn("mean_accuracy", avg("accuracy").over(global_window))
        .withColumn("spread", 2 * stddev_pop("accuracy").over(global_window))
    )


def score_examples(model: Model, examples: Examples) -> DataFrame:
    """Add the model's ``score`` and ``prediction`` to the examples and drop ``features``."""
    score = scoring.apply_model(examples.frame.sparkSession, model.probability)
    scored_df = examples.frame.withColumn("score", score).drop("features")
    return scored_df.withColumn("prediction", predicted_label(col("score")))


def _evaluate_folds(scores_df: DataFrame, metric: str, with_auc: bool) -> DataFrame:
    keys = ["candidate", "fold"]
    metrics_df = evaluation.confusion_counts(scores_df, keys)
    if with_auc or metric == "roc_auc":
        metrics_df = metrics_df.join(
            evaluation.exact_auc(scores_df, keys).select(*keys, "auc", "gini"), keys
        )
    return metrics_df.withColumn(
        "score", col("auc") if metric == "roc_auc" else label_metric(metric)
    )


def _cross_val_predict(estimator: Estimator, examples: Examples) -> DataFrame:
    df = examples.frame.withColumn("features", array_to_vector("features"))

    def fit_and_predict(fold: int) -> DataFrame:
        model = estimator.copy().fit(df.filter(col("fold") != fold))
        predictions_df = model.transform(df.filter(col("fold") == fold))
        return predictions_df.select("fold", "label", col("prediction").alias("score"))

    return union_all(
        run_concurrently(df.sparkSession, fit_and_predict, examples.folds, limit=4)
    )
