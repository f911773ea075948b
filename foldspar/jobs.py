"""Registry of named jobs that run from a settings file."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldspar.plans import profiling, single_model, study, uploads
from foldspar.plans.chunked_uploads import load_folder_in_chunks
from foldspar.plans.epoch_training import train_network, train_until_settled
from foldspar.plans.model_selection import select_model
from foldspar.plans.parameter_search import search_parameters
from foldspar.plans.workspace import Workspace
from foldspar.settings import (
    ChunkSettings,
    Settings,
    EarlyStoppingSettings,
    TrainingSettings,
    UploadSettings,
)


@dataclass(frozen=True)
class Job:
    purpose: str
    settings: type[Settings]
    run: Callable[[SparkSession, Any], Any]


def _run_profile(spark: SparkSession, settings: TrainingSettings) -> DataFrame:
    workspace = Workspace(spark, settings)
    id_col = settings.id_column
    label_col = settings.target
    return profiling.profile_table(
        workspace.inferred_train, id_col, label_col, workspace.reports
    )


JOBS = {
    "plan": Job(
        "say what load would do with each file", UploadSettings, uploads.plan_folder
    ),
    "copy": Job(
        "copy CSV files to a storage prefix", UploadSettings, uploads.copy_folder
    ),
    "load": Job(
        "copy, then load the training files", UploadSettings, uploads.load_folder
    ),
    "load-each": Job(
        "load each file as its own table", UploadSettings, uploads.load_each_file
    ),
    "load-chunks": Job(
        "load each file in resumable chunks", ChunkSettings, load_folder_in_chunks
    ),
    "profile": Job("describe the training table", TrainingSettings, _run_profile),
    "select": Job("choose a family on a hold-out", TrainingSettings, select_model),
    "search": Job("choose by cross-validation", TrainingSettings, search_parameters),
    "study": Job("run boosted-tree trials", TrainingSettings, study.run_study),
    "fit": Job(
        "fit and save one fixed model",
        TrainingSettings,
        single_model.fit_beside_holdout,
    ),
    "train": Job("train a network by epochs", TrainingSettings, train_network),
    "settle": Job(
        "train a network until its loss settles",
        EarlyStoppingSettings,
        train_until_settled,
    ),
    "score": Job(
        "apply a saved model", TrainingSettings, single_model.score_with_saved_model
    ),
}


def run_job(
    spark: SparkSession, name: str, settings_file: str, **overrides: Any
) -> Any:
    """Load the settings file, apply any overrides, run the named job and return its result."""
    job = JOBS[name]
    return job.run(spark, job.settings.read(spark, settings_file, **overrides))
