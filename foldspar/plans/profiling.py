"""Data profiling reports for a training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldspar.functions.columns import numeric_columns
from foldspar.operators import correlation, profile
from foldspar.session import run_concurrently
from foldspar.sources.outputs import Reports
from foldspar.storage import materialize


def summarize_table(df: DataFrame, key: str, reports: Reports) -> DataFrame:
    """Report the shape, column names and numeric summary statistics, and return the statistics."""
    summary = materialize(profile.describe(df, numeric_columns(df, without=[key])))
    row_count = summary.first().row_count
    reports.note(
        "shape", {"rows": row_count, "columns": len(df.columns), "names": df.columns}
    )
    reports.table("summary", summary)
    return summary


def profile_table(df: DataFrame, key: str, label: str, reports: Reports) -> DataFrame:
    """Extend ``summarize_table`` with a preview, histograms, class balance and top correlations."""

    def report_statistics() -> DataFrame:
        summary = summarize_table(df, key, reports)
        feature_stats = summary.filter(col("column_name") != label)
        reports.table("moment_histograms", profile.moment_histograms(feature_stats))
        return summary

    def report_first_rows() -> None:
        reports.table("first_rows", profile.first_rows(df, key))

    def report_class_balance() -> None:
        reports.table("class_shares", profile.value_frequencies(df, [label]))

    def report_top_correlations() -> None:
        matrix = correlation.compute_correlations(
            df, numeric_columns(df, without=[key])
        )
        reports.table("top_correlations", correlation.select_top_correlations(matrix))

    tasks = (
        report_statistics,
        report_first_rows,
        report_class_balance,
        report_top_correlations,
    )
    return run_concurrently(df.sparkSession, lambda task: task(), tasks)[0]
