"""Tune model families on shared folds, select the best by cross-validation, refit and predict."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldspar.learners.boosting import BoostedTrees
from foldspar.learners.examples import Examples
from foldspar.learners.families import BOOSTER_FAMILIES
from foldspar.learners.forest import Forest
from foldspar.learners.importance import feature_importance
from foldspar.learners.predictor import Predictor
from foldspar.learners.search import SearchResult, search, assign_stratified_folds
from foldspar.learners.trees import Ensemble
from foldspar.operators.joins import union_all
from foldspar.plans.workspace import Workspace
from foldspar.session import run_concurrently
from foldspar.settings import TrainingSettings


@dataclass
class SearchRun:
    """Outputs of a hyperparameter search. Fields are None for steps skipped by the run mode.

    ``examples`` has the shared fold assignments; ``results`` combines all families' search results.
    """

    examples: Examples | None = None
    results: DataFrame | None = None
    winner: SearchResult | None = None
    importance: DataFrame | None = None
    predictor: Predictor | None = None
    predictions: DataFrame | None = None


def search_parameters(spark: SparkSession, settings: TrainingSettings) -> SearchRun:
    """Run the hyperparameter search and prediction steps enabled in ``settings``.

    Ties go to the family listed first. After a search, predictions use the reloaded saved model.
    """
    workspace = Workspace(spark, settings)
    run = SearchRun()
    if settings.searches:
        preprocessor = workspace.fit_preparation()
        run.examples = assign_stratified_folds(
            workspace.examples(preprocessor), settings.folds
        )
        with run.examples.sharing():
            run.winner, run.results = _search_families(workspace, run.examples)
            model = run.winner.best.fit(run.examples)
        workspace.save(Predictor(run.winner.best, preprocessor, model))
        run.predictor = workspace.load()
        run.importance = _report_importance(workspace, run.predictor)
    else:
        run.predictor = workspace.refit(workspace.load())
    if settings.predicts:
        run.predictions = workspace.submit(run.predictor)
    return run


def _search_families(
    workspace: Workspace, examples: Examples
) -> tuple[SearchResult, DataFrame]:
    settings = workspace.settings
    candidate_groups = [
        settings.candidates(family) for family in settings.families or BOOSTER_FAMILIES
    ]
    workspace.report_idle_parameters(
        [candidate for group in candidate_groups for candidate in group]
    )
    search_results = run_concurrently(
        workspace.spark,
        lambda candidates: search(
            examples, candidates, settings.metric, settings.report_auc
        ),
        candidate_groups,
        settings.at_once,
    )
    best_result = max(search_results, key=lambda result: result.best_score)
    summary = [
        {
            "family": result.best.family,
            "best_params": result.best.params,
            f"best_{settings.metric}": result.best_score,
            "seconds": round(result.seconds, 2),
            "is_winner": result is best_result,
        }
        for result in search_results
    ]
    results_df = union_all(result.results for result in search_results)
    workspace.reports.note("searches", summary)
    workspace.reports.table("search_results", results_df)
    return best_result, results_df


def _report_importance(workspace: Workspace, predictor: Predictor) -> DataFrame:
    """Return feature importances. Only tree models get a report, as other models have no splits."""
    has_trees = isinstance(predictor.model, BoostedTrees | Forest)
    trees = predictor.model.trees if has_trees else Ensemble.of([])
    importance = feature_importance(
        workspace.spark, trees, predictor.preparation.features
    )
    if has_trees:
        workspace.reports.table("feature_importance", importance)
    return importance
