"""Tune several model families, select the best on a holdout set, refit it and predict."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, lit

from foldspar.functions.scores import label_metric
from foldspar.learners import scoring
from foldspar.learners.examples import Examples, Model
from foldspar.learners.families import CLASSIC_FAMILIES
from foldspar.learners.predictor import Predictor
from foldspar.learners.search import (
    Candidate,
    SearchResult,
    score_examples,
    search,
    assign_stratified_folds,
)
from foldspar.operators import evaluation
from foldspar.operators.joins import union_all
from foldspar.plans.workspace import HOLDOUT_FOLD, Workspace, hold_out
from foldspar.session import run_concurrently, create_local_dataframe
from foldspar.settings import SettingsError, TrainingSettings
from foldspar.storage import materialize

_LEADERBOARD_SCHEMA = (
    "family string, params string, cv_score double, tp bigint, fp bigint, fn bigint, tn bigint, "
    "holdout_score double, is_winner boolean, seconds double"
)


@dataclass
class SelectionResult:
    """Outputs of a model selection run. Fields are None for steps skipped by the mode or settings.

    ``holdout`` and ``second_holdout`` contain every labelled row, scored by the best model trained
    without ``HOLDOUT_FOLD``. ``quality`` contains the metrics for the second holdout set.
    """

    saved: Predictor | None = None
    leaderboard: DataFrame | None = None
    holdout: DataFrame | None = None
    holdout_score: float | None = None
    second_holdout: DataFrame | None = None
    quality: Row | None = None
    refitted: Predictor | None = None
    predictions: DataFrame | None = None


@dataclass(frozen=True)
class _TunedModel:
    """A model family's best candidate, fitted on all tuning rows."""

    search: SearchResult
    model: Model
    seconds: float


def select_model(spark: SparkSession, settings: TrainingSettings) -> SelectionResult:
    workspace = Workspace(spark, settings)
    selection = SelectionResult()
    examples = None
    if settings.searches:
        preprocessor = workspace.fit_preparation()
        examples = workspace.examples(preprocessor).stored()
        split = hold_out(examples, settings.holdout_share, settings.seed)
        tuned_models = _tune_families(workspace, split)
        best_tuned, selection.holdout_score, selection.leaderboard = _select_best_model(
            workspace, tuned_models, split
        )
        selection.holdout = score_examples(best_tuned.model, split)
        workspace.save(
            Predictor(best_tuned.search.best, preprocessor, best_tuned.model)
        )
        if settings.report_share:
            quality_result = _check_quality(workspace, best_tuned.search.best, examples)
            selection.second_holdout, selection.quality = quality_result
    selection.saved = workspace.load()
    if settings.predicts:
        selection.refitted = workspace.refit(selection.saved, examples)
        selection.predictions = workspace.submit(selection.refitted)
    return selection


def _tune_families(workspace: Workspace, split: Examples) -> list[_TunedModel]:
    """Tune every model family on the same cross-validation folds, excluding the holdout rows."""
    settings = workspace.settings
    if split.folds != [0, HOLDOUT_FOLD]:
        raise SettingsError(
            f"{split.size} rows are too few to hold out {settings.holdout_share}"
        )
    tuning_set = assign_stratified_folds(split.only(0), settings.folds)

    def tune_family(family: str) -> _TunedModel:
        start_time = time.perf_counter()
        result = search(
            tuning_set,
            settings.candidates(family),
            settings.metric,
            settings.report_auc,
        )
        return _TunedModel(
            result, result.best.fit(tuning_set), time.perf_counter() - start_time
        )

    families = settings.families or CLASSIC_FAMILIES
    with tuning_set.sharing():
        tuned_models = run_concurrently(
            workspace.spark, tune_family, families, settings.at_once
        )
    workspace.reports.table(
        "search_results", union_all(tuned.search.results for tuned in tuned_models)
    )
    return tuned_models


def _select_best_model(
    workspace: Workspace, tuned_models: list[_TunedModel], split: Examples
) -> tuple[_TunedModel, float, DataFrame]:
    """Return the best model, its holdout score and the leaderboard.

    All models are scored in a single scan. Ties go to the model listed first.
    """
    models_by_fold = {HOLDOUT_FOLD: [tuned.model for tuned in tuned_models]}
    scores = scoring.score_candidates(split.only(HOLDOUT_FOLD), models_by_fold)
    metric = coalesce(label_metric(workspace.settings.metric), lit(0.0))
    counts = evaluation.confusion_counts(scores, ["candidate"]).withColumn(
        "score", metric
    )
    results = sorted(counts.collect())
    best = max(results, key=lambda result: result.score)
    rows = [
        (
            tuned.search.best.family,
            tuned.search.best.params_json,
            tuned.search.best_score,
        )
        + (
            result.tp,
            result.fp,
            result.fn,
            result.tn,
            result.score,
            result is best,
            tuned.seconds,
        )
        for tuned, result in zip(tuned_models, results, strict=True)
    ]
    leaderboard = create_local_dataframe(workspace.spark, rows, _LEADERBOARD_SCHEMA)
    workspace.reports.note(
        "leaderboard", [row.asDict() for row in leaderboard.collect()]
    )
    return tuned_models[best.candidate], best.score, leaderboard


def _check_quality(
    workspace: Workspace, best_candidate: Candidate, examples: Examples
) -> tuple[DataFrame, Row]:
    """Refit the best candidate on a second, independent split and report its holdout metrics."""
    settings = workspace.settings
    split = hold_out(examples, settings.report_share, settings.seed, "quality")
    scores = materialize(score_examples(best_candidate.fit(split.only(0)), split))
    counts = evaluation.confusion_counts(scores.filter(scores.fold == HOLDOUT_FOLD))
    metrics = evaluation.classification_report(counts).first()
    workspace.reports.note("quality", metrics.asDict())
    workspace.reports.table("confusion_matrix", evaluation.confusion_table(counts))
    return scores, metrics
