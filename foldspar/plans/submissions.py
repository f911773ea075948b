"""Export stored predictions as date-stamped, two-column submission files, one per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    min_by,
    substring_index,
    xxhash64,
)

from foldspar import storage
from foldspar.functions.clock import format_utc_date
from foldspar.operators.joins import union_all
from foldspar.operators.predictions import get_valid_predictions
from foldspar.session import run_concurrently, create_local_dataframe
from foldspar.sources.outputs import write_csv
from foldspar.sources.tables import CSV_OPTIONS

_FILE_SCHEMA = "id_code string, target double"


def write_submissions(
    predictions: DataFrame, expected_ids: DataFrame, base_path: str
) -> DataFrame:
    """Write each source file's valid scores for the expected ids, and return the rows read back.

    Each output is ``submission/STEM_yyyymmdd.csv`` under ``base_path``, dated by its latest
    prediction. If several files map to the same output, only the first by name is written.
    """
    spark = predictions.sparkSession
    valid_df = get_valid_predictions(predictions).join(
        expected_ids, "id_code", "left_semi"
    )
    stem = substring_index("file_name", ".", 1)
    date_suffix = format_utc_date(F.max("written_at"), "yyyyMMdd")

    with storage.staging_folder(spark) as staging_path:
        valid_df = valid_df.withColumn("part", xxhash64("file_name"))
        valid_df.write.partitionBy("part").parquet(f"{staging_path}/kept")
        staged_df = spark.read.schema(valid_df.schema).parquet(f"{staging_path}/kept")
        outputs_df = (
            staged_df.groupBy("file_name", "part")
            .agg(
                format_string("submission/%s_%s.csv", stem, date_suffix).alias(
                    "output_name"
                )
            )
            .groupBy("output_name")
            .agg(
                F.min("file_name").alias("file_name"),
                min_by("part", "file_name").alias("part"),
            )
        )

        def write_submission(output: Row) -> DataFrame:
            location = f"{base_path.rstrip('/')}/{output.output_name}"
            partition_df = staged_df.filter(col("part") == output.part)
            write_csv(
                partition_df.select("id_code", col("score").alias("target")), location
            )
            submission_df = spark.read.csv(
                storage.escape_glob(location),
                _FILE_SCHEMA,
                multiLine=True,
                **CSV_OPTIONS,
            )
            return submission_df.fillna("", ["id_code"]).withColumns(
                {
                    "file_name": lit(output.file_name),
                    "output_name": lit(output.output_name),
                }
            )

        submission_dfs = run_concurrently(spark, write_submission, outputs_df.collect())
    empty_df = create_local_dataframe(
        spark, [], f"file_name string, output_name string, {_FILE_SCHEMA}"
    )
    return union_all([empty_df, *submission_dfs])
