"""Settings files for running the training jobs on the standard tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldspar.learners.examples import Examples
from foldspar.queries import schema
from foldspar.sources.outputs import write_json
from foldspar.sources.tables import load, table_path
from foldspar.storage import run_folder


def write_wide_settings(spark: SparkSession, sf_dir: str, **overrides: Any) -> str:
    """Write a settings file for the wide tables to a new run folder, and return its path."""
    column_roles = {
        "id_column": schema.WIDE_KEY,
        "target": schema.WIDE_LABEL,
        "numbers": schema.WIDE_FEATURES,
    }
    return _write_settings_file(spark, sf_dir, "wide", column_roles | overrides)


def write_passenger_settings(spark: SparkSession, sf_dir: str, **overrides: Any) -> str:
    """Write a passenger settings file with one-hot encoded categoricals, and return its path."""
    column_roles = {
        "id_column": schema.PASSENGER_KEY,
        "target": schema.PASSENGER_LABEL,
        "numbers": schema.PASSENGER_NUMERIC_COLUMNS,
        "categories": schema.PASSENGER_CATEGORICAL_COLUMNS,
    }
    return _write_settings_file(spark, sf_dir, "passenger", column_roles | overrides)


def load_wide_examples(spark: SparkSession, sf_dir: str) -> Examples:
    train = load(spark, sf_dir, "wide_train")
    return Examples.of(train, schema.WIDE_KEY, schema.WIDE_LABEL, schema.WIDE_FEATURES)


def with_constants(df: DataFrame, **values: Any) -> DataFrame:
    """Add run-level values as literal columns."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def _write_settings_file(
    spark: SparkSession, sf_dir: str, dataset: str, settings: dict
) -> str:
    home_folder = run_folder(spark, dataset)
    defaults = {
        "home_folder": home_folder,
        "name": dataset,
        "training_file": table_path(sf_dir, f"{dataset}_train"),
        "test_file": table_path(sf_dir, f"{dataset}_test"),
    }
    write_json(spark, f"{home_folder}/settings.json", defaults | settings)
    return f"{home_folder}/settings.json"
