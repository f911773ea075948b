"""Queries over the sensor time series in ``acoustic_signal``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldspar.operators import profile, signal
from foldspar.plans import chunked_load
from foldspar.sources.tables import load
from foldspar.storage import run_folder


def signal_row_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the samples and assign consecutive row numbers across the whole signal."""
    return signal.numbered(_load_signal(spark, sf_dir))


SIGNAL_ROW_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_no, *
FROM (SELECT DISTINCT file_id, line_no, acoustic_data, time_to_failure FROM acoustic_signal)"""


def signal_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute statistics for each segment of 150,000 consecutive samples."""
    return signal.summarize_segments(_load_signal(spark, sf_dir))


SIGNAL_SEGMENTS_SQL = f"""
SELECT row_no // 150000 AS segment_no, count(*) AS row_count, count(*) = 150000 AS is_full,
       count(acoustic_data) AS value_count, avg(acoustic_data) AS mean,
       stddev_samp(acoustic_data) AS std, min(acoustic_data) AS min_value,
       max(acoustic_data) AS max_value, arg_max(time_to_failure, row_no) AS last_time_to_failure
FROM ({SIGNAL_ROW_NUMBERS_SQL}) GROUP BY segment_no"""


def chunked_append_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the signal in resumable chunks of 262,144 rows, and summarise each loaded chunk."""
    folder = run_folder(spark, "chunks")
    table = chunked_load.load_in_chunks(
        _load_signal(spark, sf_dir), pieces=f"{folder}/pieces", table=f"{folder}/table"
    )
    return chunked_load.chunk_summary(table)


CHUNKED_APPEND_LOAD_SQL = f"""
SELECT row_no // 262144 + 1 AS chunk_no, count(*) AS row_count,
       arg_min(file_id, row_no) AS first_file_id, arg_min(line_no, row_no) AS first_line_no,
       arg_max(file_id, row_no) AS last_file_id, arg_max(line_no, row_no) AS last_line_no,
       sum(acoustic_data)::BIGINT AS acoustic_sum
FROM ({SIGNAL_ROW_NUMBERS_SQL}) GROUP BY chunk_no"""


def signal_file_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact statistics of each file's readings, with duplicate and missing line counts."""
    return signal.file_profile(_load_signal(spark, sf_dir))


SIGNAL_FILE_PROFILE_SQL = """
SELECT file_id, count(*) AS row_count, (sum(stored) - count(*))::BIGINT AS copy_count,
       max(line_no) - min(line_no) + 1 - count(*) AS lost_count, count(x) AS value_count,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x::DOUBLE, 0.25) AS p25, quantile_cont(x::DOUBLE, 0.5) AS p50,
       quantile_cont(x::DOUBLE, 0.75) AS p75, max(x) AS max_value
FROM (SELECT file_id, line_no, acoustic_data AS x, count(*) AS stored
      FROM acoustic_signal GROUP BY ALL)
GROUP BY file_id"""


def signal_quartiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate reading and time-to-failure quartiles over raw rows, within 0.1% rank error."""
    columns = ["acoustic_data", "time_to_failure"]
    return profile.describe_approx(_load_signal(spark, sf_dir), columns).drop(
        "row_count", "mean", "std"
    )


def signal_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a ten-bin histogram of each file's readings, spanning that file's min to max."""
    return signal.reading_histogram(_load_signal(spark, sf_dir))


SIGNAL_HISTOGRAM_SQL = """
WITH ranges AS (
    SELECT file_id, if(min(acoustic_data) = max(acoustic_data), 0.5, 0)::DOUBLE AS padding,
           min(acoustic_data) - padding AS low, max(acoustic_data) + padding - low AS span
    FROM acoustic_signal WHERE acoustic_data IS NOT NULL GROUP BY file_id
),
counts AS (
    SELECT file_id, least(floor(10 * (acoustic_data - low) / span), 9)::INT AS bin, count(*) AS n
    FROM acoustic_signal JOIN ranges USING (file_id) WHERE acoustic_data IS NOT NULL GROUP BY ALL
)
SELECT file_id, bin, low + bin * span / 10 AS lower_edge, low + (bin + 1) * span / 10 AS upper_edge,
       coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN counts USING (file_id, bin)"""


def _load_signal(spark: SparkSession, sf_dir: str) -> DataFrame:
    columns = ("file_id", "line_no", "acoustic_data", "time_to_failure")
    return load(spark, sf_dir, "acoustic_signal").select(*columns)
