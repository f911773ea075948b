"""Queries that profile the training and test tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldspar.operators import correlation, profile
from foldspar.operators.joins import union_train_test, union_all
from foldspar.plans.profiling import profile_table
from foldspar.queries.schema import (
    PASSENGER_LABEL,
    WIDE_CELLS_SQL,
    WIDE_FEATURES,
    WIDE_KEY,
    WIDE_LABEL,
)
from foldspar.sources.outputs import Reports
from foldspar.sources.tables import load
from foldspar.storage import run_folder

# CTEs: the numeric columns of the wide training table in long format, including the label.
TRAINING_CELLS_SQL = f"""
{WIDE_CELLS_SQL},
training_cells AS (
    SELECT id_code, feature AS column_name, x FROM wide_cells WHERE source = 'train'
    UNION ALL SELECT id_code, 'target', target FROM wide_train
)"""

# Summary statistics of column x per group.
SUMMARY_SQL = """
count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
max(x) AS max_value"""


def profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write profile reports for ``wide_train``, and return exact statistics per numeric column."""
    reports = Reports(spark, run_folder(spark, "profile"))
    return profile_table(
        load(spark, sf_dir, "wide_train"), WIDE_KEY, WIDE_LABEL, reports
    )


PROFILE_REPORT_SQL = f"""
WITH {TRAINING_CELLS_SQL}
SELECT column_name, count(*) AS row_count, {SUMMARY_SQL} FROM training_cells GROUP BY column_name"""


def table_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shape, columns, warehouse types and null counts of the train and test tables."""
    return union_all(
        profile.overview(load(spark, sf_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("wide_train", "wide_test", "passenger_train", "passenger_test")
    )


TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_index::INT AS ordinal, column_name,
           CASE WHEN data_type LIKE '%INT%' THEN 'INTEGER'
                WHEN data_type IN ('FLOAT', 'DOUBLE') THEN 'FLOAT' ELSE 'STRING' END AS column_type,
           (SELECT count(*) FROM {table}) AS row_count, (count(*) OVER ())::INT AS column_count,
           (SELECT count(*) FROM {table}) - filled AS null_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
          INTO NAME column_name VALUE filled)
    JOIN (SELECT column_name, column_index, data_type FROM duckdb_columns()
          WHERE table_name = '{table}') USING (column_name)"""
    for table in ("wide_train", "wide_test", "passenger_train", "passenger_test")
)


def passenger_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact statistics of the numeric passenger columns, separately for train and test."""
    columns = ["pclass", "age", "sibsp", "parch", "fare"]
    return union_train_test(
        profile.describe(
            load(spark, sf_dir, "passenger_train"), [*columns, PASSENGER_LABEL]
        ),
        profile.describe(load(spark, sf_dir, "passenger_test"), columns),
    ).drop("row_count")


PASSENGER_DESCRIBE_SQL = f"""
WITH cells AS (
    SELECT 'train' AS source,
           unnest(['pclass', 'age', 'sibsp', 'parch', 'fare', 'survived']) AS column_name,
           unnest([pclass, age, sibsp, parch, fare, survived]) AS x
    FROM passenger_train
    UNION ALL
    SELECT 'test', unnest(['pclass', 'age', 'sibsp', 'parch', 'fare']),
           unnest([pclass, age, sibsp, parch, fare])
    FROM passenger_test
)
SELECT source, column_name, {SUMMARY_SQL} FROM cells GROUP BY source, column_name"""


def wide_describe_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each feature's quartiles over training and test rows, within 0.1% rank error."""
    df = union_train_test(
        load(spark, sf_dir, "wide_train"), load(spark, sf_dir, "wide_test")
    )
    stats = profile.describe_approx(df, WIDE_FEATURES)
    return stats.withColumnRenamed("column_name", "feature").drop(
        "row_count", "mean", "std"
    )


def feature_moment_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build ten-bin histograms of the feature means and standard deviations."""
    train = load(spark, sf_dir, "wide_train")
    return profile.moment_histograms(profile.column_moments(train, WIDE_FEATURES))


FEATURE_MOMENT_HISTOGRAMS_SQL = f"""
WITH {WIDE_CELLS_SQL},
moments AS (
    UNPIVOT (SELECT avg(x) AS mean, stddev_samp(x) AS std FROM wide_cells WHERE source = 'train'
             GROUP BY feature)
    ON mean, std INTO NAME statistic VALUE x
),
ranges AS (
    SELECT statistic, if(min(x) = max(x), 0.5, 0) AS padding, min(x) - padding AS low,
           max(x) + padding - low AS span
    FROM moments GROUP BY statistic
),
bins AS (
    SELECT statistic, bin, low + bin * span / 10 AS lower_edge,
           low + (bin + 1) * span / 10 AS upper_edge
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges)
)
SELECT bins.*, count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin = 9)) AS feature_count
FROM bins JOIN moments USING (statistic) GROUP BY ALL"""


def class_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the proportions of the label classes and passenger categories, ranked by frequency."""
    categorical_columns = [PASSENGER_LABEL, "pclass", "sex", "embarked"]
    return profile.value_frequencies(
        load(spark, sf_dir, "wide_train"), [WIDE_LABEL]
    ).unionByName(
        profile.value_frequencies(
            load(spark, sf_dir, "passenger_train"), categorical_columns
        )
    )


CLASS_SHARES_SQL = """
WITH cells AS (
    SELECT 'target' AS column_name, target::VARCHAR AS value FROM wide_train
    UNION ALL
    SELECT unnest(['survived', 'pclass', 'sex', 'embarked']),
           unnest([survived::VARCHAR, pclass::VARCHAR, sex, embarked])
    FROM passenger_train
)
SELECT column_name, value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS share_rank
FROM cells WHERE value IS NOT NULL GROUP BY column_name, value"""


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of numeric columns in ``wide_train``."""
    return correlation.compute_correlations(
        load(spark, sf_dir, "wide_train"), [WIDE_LABEL, *WIDE_FEATURES]
    )


CORRELATION_MATRIX_SQL = f"""
WITH {TRAINING_CELLS_SQL}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
       CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
            THEN corr(a.x, b.x) END AS correlation
FROM training_cells a JOIN training_cells b USING (id_code) GROUP BY column_a, column_b"""


def top_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 30 absolute correlations between distinct columns of ``wide_train``."""
    return correlation.select_top_correlations(correlation_matrix(spark, sf_dir))


TOP_CORRELATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, column_a, column_b)::INT
           AS pair_rank,
       column_a, column_b, abs(correlation) AS abs_correlation
FROM ({CORRELATION_MATRIX_SQL}) WHERE column_a <> column_b AND correlation IS NOT NULL
QUALIFY pair_rank <= 30"""
