"""Queries that prepare rows for training: features, weights, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from foldspar.functions.columns import quoted, value_array
from foldspar.operators import encoding, scaling, splits
from foldspar.operators.joins import union_train_test
from foldspar.operators.preparation import Preparation
from foldspar.operators.row_statistics import summarize_rows
from foldspar.plans.feature_tables import write_feature_tables
from foldspar.queries.schema import (
    PASSENGER_CATEGORICAL_COLUMNS,
    PASSENGER_KEY,
    PASSENGER_LABEL,
    PASSENGER_NUMERIC_COLUMNS,
    WIDE_CELLS_SQL,
    WIDE_FEATURES,
    WIDE_KEY,
    WIDE_LABEL,
)
from foldspar.sources.tables import load
from foldspar.storage import run_folder


def stack_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the training and test passengers, with a ``source`` column to split them again."""
    return union_train_test(*_load_train_test(spark, sf_dir, "passenger"))


STACK_TRAIN_TEST_SQL = """
SELECT 'train' AS source, * FROM passenger_train
UNION ALL BY NAME SELECT 'test' AS source, * FROM passenger_test"""


def scaler_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's count, min, max, mean and stddev over training, test and all rows."""
    return scaling.statistics_by_scope(
        *_load_train_test(spark, sf_dir, "wide"), WIDE_FEATURES
    )


SCALER_STATISTICS_SQL = f"""
WITH {WIDE_CELLS_SQL}
SELECT feature, coalesce(source, 'all') AS scope, count(x) AS value_count, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean, stddev_pop(x) AS std
FROM wide_cells GROUP BY feature, ROLLUP (source)"""

# Common table expressions that scale every feature value using the statistics of each scope.
SCALED_CELLS_SQL = f"""
{WIDE_CELLS_SQL},
scaled_cells AS (
    SELECT *, x NOT BETWEEN min_value AND max_value AS outside,
           if(min_value = max_value, 0 * x, (x - min_value) / (max_value - min_value)) AS minmax,
           if(min_value = max_value, 0 * x, (x - mean) / std) AS zscore
    FROM wide_cells JOIN ({SCALER_STATISTICS_SQL}) USING (feature)
)"""


def scaled_feature_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write feature tables with raw, min-max and z-score columns, and return them as arrays."""
    train, test = _load_train_test(spark, sf_dir, "wide")
    preprocessor = Preparation.fit(
        train, WIDE_FEATURES, scale_on=union_train_test(train, test)
    )
    folder = run_folder(spark, "scaled-features")
    tables = write_feature_tables(
        train, test, WIDE_KEY, WIDE_LABEL, preprocessor, folder
    )
    block_prefixes = {
        "raw": "",
        "tc1": scaling.MINMAX_PREFIX,
        "tc2": scaling.ZSCORE_PREFIX,
    }
    return union_train_test(*tables).select(
        "source",
        WIDE_KEY,
        WIDE_LABEL,
        *(
            value_array([prefix + name for name in WIDE_FEATURES]).alias(block)
            for block, prefix in block_prefixes.items()
        ),
    )


SCALED_FEATURE_TABLES_SQL = f"""
WITH {SCALED_CELLS_SQL}
SELECT source, id_code, target, list(coalesce(x, 0) ORDER BY slot) AS raw,
       list(coalesce(minmax, 0) ORDER BY slot) AS tc1,
       list(coalesce(zscore, 0) ORDER BY slot) AS tc2
FROM scaled_cells WHERE scope = 'all' GROUP BY source, id_code, target"""


def train_fitted_scaling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale test rows using training statistics, and count values outside the training range."""
    train, test = _load_train_test(spark, sf_dir, "wide")
    scaler = scaling.Scaler.fit(train, WIDE_FEATURES)
    return test.select(
        WIDE_KEY,
        scaler.minmax().alias("minmax"),
        scaler.zscore().alias("zscore"),
        scaler.outside_count().alias("outside_count"),
    )


TRAIN_FITTED_SCALING_SQL = f"""
WITH {SCALED_CELLS_SQL}
SELECT id_code, list(minmax ORDER BY slot) AS minmax, list(zscore ORDER BY slot) AS zscore,
       (count(*) FILTER (outside))::INT AS outside_count
FROM scaled_cells WHERE scope = 'train' AND source = 'test' GROUP BY id_code"""


def row_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row-wise sum, min, max, moments and median of the features."""
    return summarize_rows(
        union_train_test(*_load_train_test(spark, sf_dir, "wide")),
        WIDE_FEATURES,
        ["source", WIDE_KEY],
    )


ROW_STATISTICS_SQL = f"""
WITH {WIDE_CELLS_SQL}
SELECT source, id_code, count(x)::INT AS value_count, coalesce(sum(x), 0) AS row_sum,
       min(x) AS row_min, max(x) AS row_max, avg(x) AS row_mean, stddev_samp(x) AS row_std,
       CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS row_skew,
       CASE WHEN count(x) >= 4 THEN if(min(x) = max(x), 0, kurtosis(x)) END AS row_kurt,
       median(x) AS row_median
FROM wide_cells GROUP BY source, id_code"""


def one_hot_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the one-hot vocabulary from training passengers, and list unseen test categories."""
    return encoding.build_vocabulary(
        *_load_train_test(spark, sf_dir, "passenger"), PASSENGER_CATEGORICAL_COLUMNS
    )


ONE_HOT_VOCABULARY_SQL = f"""
WITH cells AS (
    SELECT source, unnest(range(5)) AS place,
           unnest(['pclass', 'embarked', 'sex', 'sibsp', 'parch']) AS column_name,
           unnest([pclass, 0, 0, sibsp, parch]) AS number,
           unnest([pclass::VARCHAR, embarked, sex, sibsp::VARCHAR, parch::VARCHAR]) AS category
    FROM ({STACK_TRAIN_TEST_SQL})
),
counts AS (
    SELECT * EXCLUDE (source), count(*) FILTER (source = 'train') AS train_count,
           count(*) FILTER (source = 'test') AS test_count
    FROM cells WHERE category IS NOT NULL GROUP BY ALL
)
SELECT column_name, category,
       CASE WHEN train_count > 0 THEN column_name || '_' || category END AS feature_name,
       CASE WHEN train_count > 0 THEN
           row_number() OVER (ORDER BY train_count = 0, place, number, category)::INT - 1
       END AS slot,
       train_count, test_count
FROM counts"""


def passenger_feature_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one-hot encoded passenger tables, and return them with the indicators as an array."""
    train, test = _load_train_test(spark, sf_dir, "passenger")
    preprocessor = Preparation.fit(
        train, PASSENGER_NUMERIC_COLUMNS, PASSENGER_CATEGORICAL_COLUMNS
    )
    folder = run_folder(spark, "passenger-features")
    tables = write_feature_tables(
        train, test, PASSENGER_KEY, PASSENGER_LABEL, preprocessor, folder
    )
    indicators = array(*map(quoted, preprocessor.encoder.names))
    return union_train_test(*tables).select(
        "source",
        PASSENGER_KEY,
        PASSENGER_LABEL,
        *PASSENGER_NUMERIC_COLUMNS,
        indicators.cast("array<int>").alias("indicators"),
    )


PASSENGER_FEATURE_TABLES_SQL = f"""
WITH passengers AS (
    SELECT *, (SELECT list(feature_name ORDER BY slot) FROM ({ONE_HOT_VOCABULARY_SQL})
               WHERE slot IS NOT NULL) AS vocabulary,
           ['pclass_' || pclass, 'embarked_' || embarked, 'sex_' || sex, 'sibsp_' || sibsp,
            'parch_' || parch] AS own
    FROM ({STACK_TRAIN_TEST_SQL})
)
SELECT source, passenger_id, survived, coalesce(age, 0) AS age, coalesce(fare, 0) AS fare,
       [list_contains(own, entry)::INT FOR entry IN vocabulary] AS indicators
FROM passengers"""


def network_input_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build single-precision feature arrays and one-hot targets for a neural network."""
    train = load(spark, sf_dir, "wide_train")
    return encoding.build_network_inputs(train, WIDE_KEY, WIDE_LABEL, WIDE_FEATURES)


NETWORK_INPUT_MATRIX_SQL = f"""
WITH {WIDE_CELLS_SQL}
SELECT id_code, [coalesce(x, 0)::FLOAT FOR x IN xs] AS features,
       [1 - target, target]::FLOAT[] AS target_one_hot,
       (len(xs) - list_count(xs))::INT AS filled_count
FROM wide_rows WHERE source = 'train'"""


def balanced_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each training row a sample weight so that both classes have the same total weight."""
    return splits.balanced_weights(_load_labels(spark, sf_dir), WIDE_LABEL)


BALANCED_CLASS_WEIGHTS_SQL = """
SELECT id_code, target,
       count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target))
           AS weight
FROM wide_train"""


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag two independent, reproducible holdout sets, each exactly 80% of the training rows."""
    labels_df = _load_labels(spark, sf_dir)
    return labels_df.select(
        "*",
        splits.exact_holdout(labels_df, WIDE_KEY, share=0.8, seed=0).alias("held_out"),
        splits.exact_holdout(labels_df, WIDE_KEY, share=0.8, seed=1).alias(
            "held_out_other"
        ),
    )


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the training rows to five stratified folds using a seeded shuffle."""
    return splits.assign_shuffled_folds(
        _load_labels(spark, sf_dir), WIDE_KEY, WIDE_LABEL, folds=5, seed=1001
    )


def _load_train_test(
    spark: SparkSession, sf_dir: str, dataset_name: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, sf_dir, f"{dataset_name}_train"), load(
        spark, sf_dir, f"{dataset_name}_test"
    )


def _load_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "wide_train").select(WIDE_KEY, WIDE_LABEL)
