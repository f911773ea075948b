"""Score streaming data with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldspar.learners.predictor import Predictor
from foldspar.streaming.runtime import run_stream


def score_stream(
    rows: DataFrame,
    key_col: str,
    model_folder: str,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Append each row's id, score and prediction to the job's output, and return that output.

    The model is loaded once. The file sink's commit log gives exactly-once output across restarts.
    """
    spark = rows.sparkSession
    output_path = f"{folder}/predictions"
    scores = (
        Predictor.load(spark, model_folder)
        .predict(rows, key_col)
        .withColumnRenamed("key", key_col)
    )
    run_stream(
        spark,
        scores.writeStream.format("parquet").option("path", output_path),
        folder,
        every,
    )
    return spark.read.schema(scores.schema).parquet(output_path)
