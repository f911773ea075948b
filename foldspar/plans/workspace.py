"""Input and output handling shared by all training jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldspar import storage
from foldspar.functions.columns import numeric_columns
from foldspar.functions.draws import bernoulli_mask
from foldspar.learners.examples import Examples
from foldspar.learners.families import FAMILIES
from foldspar.learners.predictor import Predictor
from foldspar.learners.search import Candidate
from foldspar.operators.joins import union_train_test
from foldspar.operators.preparation import Preparation, require_columns
from foldspar.plans.profiling import summarize_table
from foldspar.settings import SettingsError, TrainingSettings
from foldspar.sources.outputs import Reports, write_csv
from foldspar.sources.tables import CsvTable, is_csv, read_csv

HOLDOUT_FOLD = 1


def hold_out(
    examples: Examples, fraction: float, seed: int, salt: str = "holdout"
) -> Examples:
    """Assign a random fraction of the examples to ``HOLDOUT_FOLD`` and the rest to fold 0."""
    return examples.holding_out(bernoulli_mask(col("key"), fraction, seed, salt))


class Workspace:
    """Access to the tables, saved model, prediction file and reports configured in the settings.

    Tables are read lazily, when a job first needs them.
    """

    def __init__(self, spark: SparkSession, settings: TrainingSettings):
        self.spark = spark
        self.settings = settings
        self.reports = Reports(spark, settings.reports_location)
        self._csv = cache(self._scan_csv)

    @cached_property
    def inferred_train(self) -> DataFrame:
        """The full training table. A CSV column is inferred as numeric if all its values are."""
        df = self._read(self.settings.training_location, [], [])
        require_columns(df, [self.settings.target])
        return df

    def fit_preparation(self) -> Preparation:
        """Fit the feature preprocessor.

        If ``settings.numbers`` is None, use all numeric columns except the id, target and
        categorical columns. Excluded columns are reported, with a non-numeric sample for CSV input.
        """
        settings = self.settings
        if settings.describe_input:
            summarize_table(self.inferred_train, settings.id_column, self.reports)
        numeric_cols = settings.numbers
        categorical_cols = settings.categories
        if numeric_cols is None:
            reserved_cols = [settings.id_column, settings.target, *categorical_cols]
            numeric_cols = numeric_columns(self.inferred_train, without=reserved_cols)
            location = settings.training_location
            non_numeric_values = self._csv(location).misfits if is_csv(location) else {}
            excluded_cols = self.inferred_train.drop(
                *reserved_cols, *numeric_cols
            ).columns
            self.reports.note(
                "left_out_columns",
                {name: non_numeric_values.get(name) for name in excluded_cols},
            )
        if not numeric_cols and not categorical_cols:
            raise SettingsError(f"{settings.training_location} has no feature columns")
        train = self._read(settings.training_location, numeric_cols, categorical_cols)
        combined_df = None
        if settings.scaled_copies:
            combined_df = union_train_test(
                train,
                self._read(settings.test_location, numeric_cols, categorical_cols),
            )
        return Preparation.fit(
            train, numeric_cols, categorical_cols, scale_on=combined_df
        )

    def examples(self, preprocessor: Preparation) -> Examples:
        key = self.settings.id_column
        target = self.settings.target
        location = self.settings.training_location
        train = self._read(location, preprocessor.numbers, preprocessor.categories)
        features_df = preprocessor.apply(train, keep=[key, target])
        return Examples.of(
            features_df, key, target, preprocessor.features, self.settings.bins
        )

    def save(self, predictor: Predictor) -> None:
        predictor.save(self.spark, self.settings.model_location)

    def load(self) -> Predictor:
        """Load ``model_folder`` if set, else the latest model with this name as of the run date."""
        settings = self.settings
        models_root = self.settings.below_home("model")
        model_paths = [
            f"{models_root}/{name}"
            for name in storage.list_child_names(self.spark, models_root)
            if re.fullmatch(re.escape(settings.name) + "_[0-9]{8}", name)
            and name[-8:] <= str(settings.run_date)
        ]
        latest_path = max(model_paths, default=settings.model_location)
        return Predictor.load(self.spark, settings.model_folder or latest_path)

    def refit(
        self, predictor: Predictor, examples: Examples | None = None
    ) -> Predictor:
        """Return a copy of ``predictor`` with its candidate refitted on all labelled rows."""
        examples = examples or self.examples(predictor.preparation)
        return replace(predictor, model=predictor.candidate.fit(examples))

    def submit(self, predictor: Predictor) -> DataFrame:
        """Write the prediction file, and return the test rows' scores and predictions."""
        settings = self.settings
        preprocessor = predictor.preparation
        test = self._read(
            settings.test_location, preprocessor.numbers, preprocessor.categories
        )
        predictions = storage.materialize(predictor.predict(test, settings.id_column))
        submission_df = predictions.select(
            "key", "prediction" if settings.output == "label" else "score"
        )
        write_csv(
            submission_df.toDF(settings.id_column, settings.target),
            settings.submission_location,
        )
        return predictions

    def report_idle_parameters(self, candidates: Sequence[Candidate]) -> None:
        unused_params = [
            {
                "family": candidate.family,
                "params": candidate.params,
                "without_effect": reasons,
            }
            for candidate in candidates
            if (reasons := FAMILIES[candidate.family].idle_parameters(candidate.params))
        ]
        self.reports.note("idle_parameters", unused_params)

    def _read(
        self,
        location: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> DataFrame:
        """Read a Parquet or CSV table and validate its required columns.

        CSV id and categorical columns stay strings so their values match across train and test.
        """
        string_cols = [self.settings.id_column, *categorical_cols]
        if not is_csv(location):
            df = self.spark.read.parquet(location)
        else:
            csv = self._csv(location)
            if invalid_values := {
                name: csv.misfits[name] for name in numeric_cols if name in csv.misfits
            }:
                raise SettingsError(
                    f"cells of {location} are no numbers or null_words: {invalid_values}"
                )
            df = csv.typed(string_cols)
        require_columns(df, [*string_cols, *numeric_cols])
        return df

    def _scan_csv(self, location: str) -> CsvTable:
        dialect = self.settings.null_words, self.settings.multiline_cells
        return CsvTable.infer(read_csv(self.spark, location, *dialect))
