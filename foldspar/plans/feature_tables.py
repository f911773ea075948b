"""Transform raw training and test tables into Parquet tables with the same feature columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldspar.operators.joins import split_by_source, union_train_test
from foldspar.operators.preparation import Preparation
from foldspar.session import run_concurrently
from foldspar.sources.outputs import create_overwrite_writer


def write_feature_tables(
    train: DataFrame,
    test: DataFrame,
    key: str,
    label: str,
    preprocessor: Preparation,
    folder: str,
) -> list[DataFrame]:
    """Preprocess both tables, write them to ``folder`` and read them back. No rows are dropped."""
    spark = train.sparkSession
    features_df = preprocessor.apply(
        union_train_test(train, test), keep=["source", key, label]
    )
    tables = dict(zip(("train", "test"), split_by_source(features_df, label)))

    def write_table(name: str) -> DataFrame:
        location = f"{folder.rstrip('/')}/{name}"
        create_overwrite_writer(tables[name], location).parquet(location)
        return spark.read.schema(tables[name].schema).parquet(location)

    return run_concurrently(spark, write_table, tables)
