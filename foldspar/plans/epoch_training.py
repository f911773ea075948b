"""Train a neural network for a fixed number of epochs or with early stopping.

Layers, activation, solver and learning rate come from the ``mlp`` search space's single candidate.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from foldspar.learners.examples import NO_FOLD, Examples, FitSpec
from foldspar.learners.perceptron import EpochPhase, epoch_run, train_by_epochs
from foldspar.learners.predictor import Predictor
from foldspar.learners.search import Candidate, score_examples
from foldspar.operators import evaluation
from foldspar.plans.workspace import HOLDOUT_FOLD, Workspace, hold_out
from foldspar.session import create_local_dataframe
from foldspar.settings import SettingsError, EarlyStoppingSettings, TrainingSettings

FAMILY = "mlp"

_PHASES_SCHEMA = (
    "epoch int, phase string, row_count bigint, loss double, correct_count bigint, "
    "accuracy double, is_best boolean, kept_accuracy double"
)
_EPOCHS_SCHEMA = "epoch int, row_count bigint, loss double, stalled int, stop_reason string, holdout_auc double"


def train_network(spark: SparkSession, settings: TrainingSettings) -> DataFrame:
    """Train and save a network for a fixed number of epochs, returning a row per epoch and phase.

    ``kept_accuracy`` is the saved model's accuracy, re-evaluated on the holdout set.
    """
    start_time = time.perf_counter()
    workspace = Workspace(spark, settings)
    candidate = _get_single_candidate(settings)
    preprocessor = workspace.fit_preparation()
    split = _split(
        workspace.examples(preprocessor), settings.holdout_share, settings.seed
    )

    fit_spec = FitSpec(candidate.params, HOLDOUT_FOLD, candidate.seed)
    model, phases, best_phase = train_by_epochs(
        split, fit_spec, settings.epochs, settings.rate_decay
    )
    elapsed_seconds = round(time.perf_counter() - start_time, 2)
    workspace.reports.note(
        "training", {"seconds": elapsed_seconds, "best_epoch": best_phase.epoch}
    )
    workspace.save(Predictor(candidate, preprocessor, model))

    confusion_df = evaluation.confusion_counts(
        score_examples(model, split.only(HOLDOUT_FOLD))
    )
    holdout_accuracy = evaluation.classification_report(confusion_df).first().accuracy
    rows = [
        (
            *phase,
            phase.correct_count / phase.row_count,
            phase is best_phase,
            holdout_accuracy,
        )
        for phase in phases
    ]
    return create_local_dataframe(spark, rows, _PHASES_SCHEMA)


def train_until_settled(
    spark: SparkSession, settings: EarlyStoppingSettings
) -> DataFrame:
    """Train and save a network with early stopping, returning one row per epoch.

    ``holdout_auc`` is the saved model's ROC-AUC on the holdout set, which is split off before
    scaling and is used for neither training nor validation.
    """
    start_time = time.perf_counter()
    workspace = Workspace(spark, settings)
    candidate = _get_single_candidate(settings)
    preprocessor = workspace.fit_preparation()
    split = hold_out(
        workspace.examples(preprocessor), settings.holdout_share, settings.seed
    )
    train_examples = split.only(0)
    validation_fold = NO_FOLD
    if not train_examples.size:
        raise SettingsError(
            f"{split.size} rows are too few to hold out {settings.holdout_share}"
        )
    if fraction := settings.validation_share:
        train_examples = _split(train_examples, fraction, settings.seed, "validation")
        validation_fold = HOLDOUT_FOLD

    fit_spec = FitSpec(candidate.params, validation_fold, candidate.seed)
    history = []
    with epoch_run(train_examples, fit_spec, settings.rate_decay) as run:
        phases = (run.train() for _ in range(settings.epochs))
        for phase, stalled_epochs, stop_reason in apply_early_stopping(
            phases, settings
        ):
            history.append(
                (phase.epoch, phase.row_count, phase.loss, stalled_epochs, stop_reason)
            )
            if settings.validation_share:
                run.validate()
    elapsed_seconds = round(time.perf_counter() - start_time, 2)
    saved_epoch = (run.best or phase).epoch
    workspace.reports.note(
        "training", {"seconds": elapsed_seconds, "kept_epoch": saved_epoch}
    )
    workspace.save(Predictor(candidate, preprocessor, run.kept))

    auc = (
        evaluation.exact_auc(score_examples(run.kept, split.only(HOLDOUT_FOLD)))
        .first()
        .auc
    )
    return create_local_dataframe(
        spark, [(*row, auc) for row in history], _EPOCHS_SCHEMA
    )


def apply_early_stopping(
    phases: Iterable[EpochPhase], settings: EarlyStoppingSettings
) -> Iterator[tuple[EpochPhase, int, str | None]]:
    """Yield (phase, consecutive epochs without improvement, stop reason or None) until stopping."""
    best_loss, stalled_epochs = math.inf, 0
    for phase in phases:
        if not math.isfinite(phase.loss):
            raise SettingsError(
                f"training diverged in epoch {phase.epoch}; lower learning_rate"
            )
        stalled_epochs = (
            0
            if phase.loss <= best_loss - settings.stop_tolerance
            else stalled_epochs + 1
        )
        best_loss = min(best_loss, phase.loss)
        if stalled_epochs > settings.stop_patience:
            yield phase, stalled_epochs, "settled"
            return
        yield phase, stalled_epochs, (
            "limit" if phase.epoch == settings.epochs - 1 else None
        )


def _get_single_candidate(settings: TrainingSettings) -> Candidate:
    if FAMILY not in settings.spaces:
        return Candidate(FAMILY, {}, settings.seed)
    candidates = settings.candidates(FAMILY)
    if len(candidates) != 1:
        raise SettingsError(f"this job needs one value for each parameter of {FAMILY}")
    return candidates[0]


def _split(
    examples: Examples, fraction: float, seed: int, purpose: str = "holdout"
) -> Examples:
    split = hold_out(examples, fraction, seed, purpose)
    if split.folds != [0, HOLDOUT_FOLD]:
        raise SettingsError(f"{split.size} rows are too few to hold out {fraction}")
    return split
