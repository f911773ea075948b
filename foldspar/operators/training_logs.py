"""Parse and summarize tab-separated logs from boosting runs.

Each log line has a ``run_id``, ``log_file``, ``line_no`` and ``line_text``. Headers and malformed
lines are ignored. A restarted run logs some iterations again, in which case the latest is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    split_part,
    struct,
    when,
)

from foldspar.functions.cells import NUMBER_PATTERN, is_full_match
from foldspar.operators.joins import join_lookup
from foldspar.operators.ordering import add_running_aggregates

# Log files written by each run, and the metadata key for its planned iteration count.
LEARN_LOG = "learn_error.tsv"
TEST_LOG = "test_error.tsv"
TIME_LOG = "time_left.tsv"
META_LOG = "meta.tsv"
PLANNED_ITERATIONS_KEY = "iterCount"

_COUNT_PATTERN = "[0-9]{1,9}"
_MEASURES = ("learn_loss", "test_loss", "passed_ms", "remaining_ms")


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse each log line into a row, with nulls for fields the line does not contain."""
    text = col("line_text")

    def is_record(log_file: str, *patterns: str) -> Column:
        return (col("log_file") == log_file) & is_full_match(text, "\t".join(patterns))

    def parse_field(condition: Column, position: int, spark_type: str) -> Column:
        raw_value = split_part(text, lit("\t"), lit(position))
        return when(condition, raw_value.try_cast(spark_type))

    is_learn = is_record(LEARN_LOG, _COUNT_PATTERN, NUMBER_PATTERN)
    is_test = is_record(TEST_LOG, _COUNT_PATTERN, NUMBER_PATTERN)
    is_timing = is_record(TIME_LOG, _COUNT_PATTERN, _COUNT_PATTERN, _COUNT_PATTERN)
    return lines_df.select(
        "run_id",
        "line_no",
        parse_field(is_learn | is_test | is_timing, 1, "int").alias("iteration"),
        parse_field(is_learn, 2, "double").alias("learn_loss"),
        parse_field(is_test, 2, "double").alias("test_loss"),
        parse_field(is_timing, 2, "bigint").alias("passed_ms"),
        parse_field(is_timing, 3, "bigint").alias("remaining_ms"),
        parse_field(
            is_record(META_LOG, PLANNED_ITERATIONS_KEY, _COUNT_PATTERN), 2, "int"
        ).alias("planned_iterations"),
    )


def iteration_table(lines_df: DataFrame) -> DataFrame:
    """Return losses and timings per run and iteration, with the run's planned iteration count."""
    planned_df = (
        parse_records(lines_df.filter(col("log_file") == META_LOG))
        .groupBy("run_id")
        .agg(_last_non_null("planned_iterations", col("line_no")))
    )
    return join_lookup(
        _aggregate_iterations(lines_df, *_MEASURES), planned_df, ["run_id"], "left"
    )


def find_early_stop_points(lines_df: DataFrame, wait: int) -> DataFrame:
    """Find where each run would have stopped after ``wait`` iterations with no lower test loss."""
    losses_df = _aggregate_iterations(
        lines_df.filter(col("log_file") == TEST_LOG), "test_loss"
    ).select(
        "run_id",
        "iteration",
        struct("test_loss", "iteration").alias("best"),
        lit(1).alias("n"),
    )
    running_df = add_running_aggregates(
        losses_df, ["iteration"], ["run_id"], sums=["n"], minima=["best"]
    )
    stop_iteration = when(
        col("iteration") - col("best_so_far.iteration") >= wait, col("iteration")
    )
    best = coalesce(min_by("best_so_far", stop_iteration), F.min("best"))
    remaining_count = col("n_total") - col("n_before") - 1
    return running_df.groupBy("run_id").agg(
        F.min(stop_iteration).alias("stop_iteration"),
        best["iteration"].alias("best_iteration"),
        best["test_loss"].alias("best_loss"),
        (best["iteration"] + 1).alias("kept_trees"),
        coalesce(min_by(remaining_count, stop_iteration), lit(0)).alias("saved_count"),
    )


def progress(lines_df: DataFrame) -> DataFrame:
    """Return each run's latest metrics, using one aggregation to support batch and streaming."""
    order_by = struct("iteration", "line_no")
    learn_iteration = when(col("learn_loss").isNotNull(), col("iteration"))
    is_finished = col("last_iteration") + 1 >= col("planned_iterations")
    return (
        parse_records(lines_df)
        .groupBy("run_id")
        .agg(
            F.max(learn_iteration).alias("last_iteration"),
            *(_last_non_null(metric, order_by) for metric in _MEASURES),
            _last_non_null("planned_iterations", col("line_no")),
        )
        .withColumn("is_finished", coalesce(is_finished, lit(False)))
    )


def _aggregate_iterations(lines_df: DataFrame, *metric_cols: str) -> DataFrame:
    return (
        parse_records(lines_df)
        .filter(col("iteration").isNotNull())
        .groupBy("run_id", "iteration")
        .agg(*(_last_non_null(metric, col("line_no")) for metric in metric_cols))
    )


def _last_non_null(name: str, order_by: Column) -> Column:
    """Return the last non-null value of a column, ordered by ``order_by``."""
    return max_by(name, when(col(name).isNotNull(), order_by)).alias(name)
