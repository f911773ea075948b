"""Jobs for one model with fixed hyperparameters: training with a holdout set, and batch scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldspar.learners.boosting import BoostedTrees
from foldspar.learners.examples import Examples
from foldspar.learners.families import FAMILIES
from foldspar.learners.predictor import Predictor
from foldspar.learners.search import score_examples
from foldspar.operators import evaluation, training_logs
from foldspar.plans.workspace import HOLDOUT_FOLD, Workspace, hold_out
from foldspar.settings import SettingsError, TrainingSettings
from foldspar.sources.outputs import write_tsv
from foldspar.storage import materialize


@dataclass(frozen=True)
class HoldoutFit:
    """A fitted model with ``scores`` for every row of ``split`` and holdout metrics in ``quality``.

    For boosted models, ``history`` has training loss, holdout loss and elapsed seconds by iteration.
    """

    predictor: Predictor
    split: Examples
    scores: DataFrame
    quality: dict[str, float]
    history: np.ndarray


def fit_beside_holdout(spark: SparkSession, settings: TrainingSettings) -> HoldoutFit:
    """Fit and save the single configured candidate. Early stopping monitors the holdout set."""
    candidates = [
        option
        for family in settings.require("families")
        for option in settings.candidates(family)
    ]
    if len(candidates) != 1:
        raise SettingsError(
            "this job needs one family, and one value for each of its parameters"
        )
    workspace = Workspace(spark, settings)
    candidate = candidates[0]
    workspace.report_idle_parameters(candidates)

    preprocessor = workspace.fit_preparation()
    split = hold_out(
        workspace.examples(preprocessor), settings.holdout_share, settings.seed
    )
    model = candidate.fit(split, HOLDOUT_FOLD)
    scores = materialize(score_examples(model, split))
    counts = evaluation.confusion_counts(scores.filter(scores.fold == HOLDOUT_FOLD))
    metrics = evaluation.classification_report(counts).first().asDict()
    workspace.reports.note("quality", metrics)

    history = model.history if isinstance(model, BoostedTrees) else np.empty((0, 3))
    if len(history):
        planned_iterations = FAMILIES[candidate.family].params(**candidate.params).trees
        _write_logs(workspace, history, planned_iterations)
    predictor = Predictor(candidate, preprocessor, model)
    workspace.save(predictor)
    return HoldoutFit(predictor, split, scores, metrics, history)


def score_with_saved_model(
    spark: SparkSession, settings: TrainingSettings
) -> DataFrame:
    """Score the test table with the saved model, without refitting or reading training data."""
    workspace = Workspace(spark, settings)
    return workspace.submit(workspace.load())


def _write_logs(
    workspace: Workspace, history: np.ndarray, planned_iterations: int
) -> None:
    """Write training logs in the TSV format that ``operators.training_logs`` reads."""
    train_losses, holdout_losses, elapsed_seconds = history.T.tolist()
    timings = [
        (
            iteration,
            round(1000 * elapsed),
            round(1000 * elapsed * (planned_iterations / (iteration + 1) - 1)),
        )
        for iteration, elapsed in enumerate(elapsed_seconds)
    ]
    logs = {
        training_logs.LEARN_LOG: [("iter", "Logloss"), *enumerate(train_losses)],
        training_logs.TEST_LOG: [("iter", "Logloss"), *enumerate(holdout_losses)],
        training_logs.TIME_LOG: [("iter", "Passed", "Remaining"), *timings],
        training_logs.META_LOG: [
            ("name", workspace.settings.name),
            (training_logs.PLANNED_ITERATIONS_KEY, planned_iterations),
        ],
    }
    for name, rows in logs.items():
        write_tsv(workspace.spark, f"{workspace.reports.folder}/{name}", rows)
