"""Streaming queries that process all available rows of a table and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldspar.queries.classifiers import NAIVE_BAYES_STATISTICS_SQL, fit_on_all_rows
from foldspar.queries.loading import CSV_FILES_SQL
from foldspar.queries.records import LOG_RECORDS_SQL
from foldspar.queries.schema import (
    STREAM_SCHEMAS,
    UPLOAD_FOLDER_NAME,
    WIDE_CELLS_SQL,
    WIDE_FEATURES,
    WIDE_KEY,
    WIDE_LABEL,
)
from foldspar.sources.tables import load, stream_table, table_path
from foldspar.storage import run_folder
from foldspar.streaming import monitors, scoring, segments
from foldspar.streaming.uploads import StreamedTables


def stream_upload_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest training files as a stream and count the valid and rejected rows per retained file."""
    tables = StreamedTables(spark, run_folder(spark, "streamed-uploads"))
    tables.follow(_read_stream(spark, sf_dir, "upload_lines"), UPLOAD_FOLDER_NAME)
    return tables.file_counts()


STREAM_UPLOAD_LOAD_SQL = f"""
WITH {CSV_FILES_SQL}
SELECT file_path, table_name, count(line_no) - count(problem) AS row_count,
       count(problem) AS rejected_count
FROM planned LEFT JOIN data_lines USING (file_path) WHERE survives GROUP BY file_path, table_name"""


def stream_naive_bayes_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a Gaussian naive Bayes model, then use it to score the stream of test rows."""
    run_dir = run_folder(spark, "streamed-scores")
    fit_on_all_rows(spark, sf_dir, "bayes").save(spark, f"{run_dir}/model")
    stream_df = _read_stream(spark, sf_dir, "wide_test")
    return scoring.score_stream(stream_df, WIDE_KEY, f"{run_dir}/model", run_dir)


STREAM_NAIVE_BAYES_SCORING_SQL = f"""
WITH {WIDE_CELLS_SQL},
evidence AS (
    SELECT id_code, sum((2 * model.target - 1) * ln(prior)) AS prior_odds,
           sum((1 - 2 * model.target) * (ln(variance) + (coalesce(x, 0) - mean) ** 2 / variance))
               / 2 AS odds,
           CASE WHEN count(*) = 1 THEN max(model.target) END AS only_class
    FROM wide_cells JOIN ({NAIVE_BAYES_STATISTICS_SQL}) model USING (feature)
    WHERE source = 'test' GROUP BY id_code, feature
)
SELECT id_code,
       coalesce(max(only_class), 1 / (1 + exp(least(-max(prior_odds) - sum(odds), 700)))) AS score,
       (score > 0.5)::INT AS prediction
FROM evidence GROUP BY id_code"""


def stream_prediction_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert streamed predictions to keep the latest one per file and id across reruns."""
    stream_df = _read_stream(spark, sf_dir, "prediction_rows")
    return monitors.current_predictions(
        stream_df, run_folder(spark, "current-predictions")
    )


STREAM_PREDICTION_UPSERT_SQL = """
SELECT file_name, id_code, first(score ORDER BY written_at DESC) AS score,
       max(written_at) AS written_at, min(written_at) AS first_written_at
FROM prediction_rows GROUP BY file_name, id_code"""


def stream_running_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally compute daily accuracy and F1 for each prediction file."""
    stream_df = _read_stream(spark, sf_dir, "prediction_rows")
    labels_df = load(spark, sf_dir, "wide_train")
    return monitors.daily_metrics(
        stream_df, labels_df, run_folder(spark, "daily-metrics")
    )


STREAM_RUNNING_METRICS_SQL = """
SELECT file_name, strftime(make_timestamp(epoch_us(written_at)), '%Y-%m-%d') AS day,
       count(*) FILTER (target = 1 AND score > 0.5) AS tp,
       count(*) FILTER (target = 0 AND score > 0.5) AS fp,
       count(*) FILTER (target = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (target = 0 AND score <= 0.5) AS tn,
       (tp + tn) / count(*) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT DISTINCT * FROM prediction_rows) JOIN wide_train USING (id_code)
WHERE score BETWEEN 0 AND 1 GROUP BY file_name, day"""


def stream_signal_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each signal file in 150,000-line segments, handling late and duplicate blocks."""
    stream_df = _read_stream(spark, sf_dir, "acoustic_signal")
    return segments.file_segments(stream_df, run_folder(spark, "file-segments"))


STREAM_SIGNAL_SEGMENTS_SQL = """
SELECT file_id, floor((line_no - 1) / 150000)::BIGINT AS segment_no, count(*) AS row_count,
       count(*) = 150000 AS is_full, count(acoustic_data) AS value_count,
       avg(acoustic_data) AS mean, stddev_samp(acoustic_data) AS std,
       min(acoustic_data) AS min_value, max(acoustic_data) AS max_value,
       arg_max(time_to_failure, line_no) AS last_time_to_failure
FROM (SELECT DISTINCT * FROM acoustic_signal) GROUP BY file_id, segment_no"""


def stream_feature_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally compute count, min, max, mean and standard deviation per class and feature."""
    stream_df = _read_stream(spark, sf_dir, "wide_train")
    run_dir = run_folder(spark, "class-moments")
    return monitors.class_moments(stream_df, WIDE_LABEL, WIDE_FEATURES, run_dir)


STREAM_FEATURE_MOMENTS_SQL = f"""
WITH {WIDE_CELLS_SQL}
SELECT target, feature, count(*) AS row_count, count(x) AS value_count, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean, stddev_pop(x) AS std
FROM wide_cells WHERE source = 'train' GROUP BY target, feature"""


def stream_training_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the latest loss, timing and status of each boosting run from its log stream."""
    stream_df = _read_stream(spark, sf_dir, "training_log_lines")
    return monitors.run_progress(stream_df, run_folder(spark, "run-progress"))


STREAM_TRAINING_PROGRESS_SQL = f"""
WITH {LOG_RECORDS_SQL},
newest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY run_id, log_file ORDER BY iteration DESC) = 1
)
SELECT run_id, max(iteration) FILTER (log_file = 'learn_error.tsv') AS last_iteration,
       (max(fields[2]) FILTER (log_file = 'learn_error.tsv'))::DOUBLE AS learn_loss,
       (max(fields[2]) FILTER (log_file = 'test_error.tsv'))::DOUBLE AS test_loss,
       (max(fields[2]) FILTER (log_file = 'time_left.tsv'))::BIGINT AS passed_ms,
       max(fields[3])::BIGINT AS remaining_ms, planned_iterations,
       coalesce(last_iteration + 1 >= planned_iterations, false) AS is_finished
FROM (SELECT DISTINCT run_id FROM training_log_lines)
LEFT JOIN newest USING (run_id) LEFT JOIN planned USING (run_id)
GROUP BY run_id, planned_iterations"""


def _read_stream(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return stream_table(spark, table_path(sf_dir, table), STREAM_SCHEMAS[table])
