"""Run a hyperparameter study of boosted-tree trials, each evaluated on its own random 50/50 split.

Trials start in order. Hyperparameter sampling is seeded, so up to ``at_once`` trials can run
concurrently without affecting the results.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldspar.functions.scores import label_metric
from foldspar.learners import spaces
from foldspar.learners.boosting import (
    STOP_RULES,
    SymmetricParams,
    fit_with_early_stopping,
)
from foldspar.learners.examples import Examples, FitSpec, Model
from foldspar.learners.search import Candidate, score_examples
from foldspar.operators.evaluation import confusion_counts
from foldspar.plans.workspace import HOLDOUT_FOLD, Workspace, hold_out
from foldspar.session import run_concurrently, create_local_dataframe
from foldspar.settings import TrainingSettings

FAMILY = "symmetric"
SPACE = {
    "trees": range(50, 301),
    "depth": range(4, 11),
    "learning_rate": spaces.LogRange(0.01, 0.3),
    "split_noise": range(101),
    "bagging_temperature": spaces.LogRange(0.01, 100),
    "stop_rule": STOP_RULES,
    "stop_wait": range(10, 51),
}

_VALIDATION_FRACTION = 0.2
_TRIAL_LOG_SCHEMA = (
    "trial int, params string, tp bigint, fp bigint, fn bigint, tn bigint, loss double"
)


def fit_with_stop_rule(candidate: Candidate, half: Examples) -> Model:
    """Fit on all of ``half``, choosing the tree count by early stopping on a validation subset.

    The trial's evaluation rows are never used for early stopping.
    """
    split = hold_out(half, _VALIDATION_FRACTION, candidate.seed, "stopping")
    if (
        not candidate.params.get("stop_rule")
        or not split.class_counts(HOLDOUT_FOLD).all()
    ):
        return candidate.fit(half)
    fit_spec = FitSpec(candidate.params, HOLDOUT_FOLD, candidate.seed)
    return fit_with_early_stopping(SymmetricParams, split, fit_spec)


def run_study(
    spark: SparkSession,
    settings: TrainingSettings,
    fit: Callable[[Candidate, Examples], Model] = fit_with_stop_rule,
) -> DataFrame:
    """Run ``settings.draws`` trials, logging each as it completes, and return one row per trial.

    ``loss`` is 1 minus balanced accuracy. ``is_best`` flags the first trial with the lowest loss.
    """
    workspace = Workspace(spark, settings)
    examples = workspace.examples(workspace.fit_preparation()).stored()
    sampled_params = spaces.draw(
        settings.space(FAMILY) or SPACE, settings.draws, settings.seed
    )
    candidates = [
        Candidate(FAMILY, params, settings.seed + index)
        for index, params in enumerate(sampled_params)
    ]
    workspace.report_idle_parameters(candidates)

    completed_trials, log_lock = [], threading.Lock()

    def run_trial(trial: int) -> dict:
        candidate = candidates[trial]
        split = hold_out(examples, 0.5, candidate.seed, "trial")
        counts = confusion_counts(
            score_examples(fit(candidate, split.only(0)), split.only(HOLDOUT_FOLD))
        )
        metrics = counts.withColumn("loss", 1 - label_metric("roc_auc")).first()
        entry = {"trial": trial, "params": candidate.params_json, **metrics.asDict()}
        with log_lock:
            completed_trials.append(entry)
            workspace.reports.note("trials", completed_trials)
        return entry

    trial_log = run_concurrently(
        spark, run_trial, range(len(candidates)), settings.at_once
    )
    scored_trials = [entry for entry in trial_log if entry["loss"] is not None]
    best_trial = min(scored_trials, key=lambda entry: entry["loss"], default=None)
    workspace.reports.note(
        "best_params", best_trial and sampled_params[best_trial["trial"]]
    )
    rows = [(*entry.values(), entry is best_trial) for entry in trial_log]
    return create_local_dataframe(spark, rows, f"{_TRIAL_LOG_SCHEMA}, is_best boolean")
