"""Tests for operators on skewed data, where one key or value accounts for a third of the rows."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from pytest import approx

from foldspar.operators import evaluation, joins, ordering, profile, signal, splits
from tests.support import auc, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

RANDOM = np.random.default_rng(11)
SIZE = 12_001
ROWS = pd.DataFrame(
    {
        "id": [f"id_{number}" for number in range(SIZE)],
        "number": RANDOM.permutation(SIZE),
        "label": (RANDOM.random(SIZE) < 0.1).astype(int),
        "group": np.where(
            RANDOM.random(SIZE) < 1 / 3, 0, RANDOM.integers(1, 2000, SIZE)
        ),
        "tail": RANDOM.standard_cauchy(SIZE),
        "holes": np.where(
            RANDOM.random(SIZE) < 0.3, np.nan, RANDOM.normal(size=SIZE).round(1)
        ),
    }
)
NUMERIC_COLUMNS = ["number", "label", "group", "tail", "holes"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(pa.table(ROWS))


def to_ordered_pandas(df):
    return df.toPandas().set_index("id").loc[ROWS.id].reset_index()


def test_exact_quartiles_match_pandas(rows):
    actual = (
        profile.describe(rows, NUMERIC_COLUMNS)
        .toPandas()
        .set_index("column_name")
        .loc[NUMERIC_COLUMNS]
    )
    expected = ROWS[NUMERIC_COLUMNS].describe().T.to_numpy()
    assert actual.drop(columns="row_count").to_numpy() == approx(expected, rel=1e-9)


def test_approximate_quartiles_are_within_rank_error_bound(rows):
    input_df = rows.withColumn("nothing", lit(None).cast("double"))
    stats_df = profile.describe_approx(input_df, [*NUMERIC_COLUMNS, "nothing"])
    actual = {row.column_name: row for row in stats_df.collect()}
    assert actual["nothing"].value_count == 0 and actual["nothing"].p50 is None
    for name in NUMERIC_COLUMNS:
        values = ROWS[name].dropna()
        assert (actual[name].min_value, actual[name].max_value) == (
            values.min(),
            values.max(),
        )
        for quartile, probability in profile.QUARTILES.items():
            assert (values < actual[name][quartile]).sum() <= (
                probability + 0.001
            ) * len(values) + 1
            assert (values <= actual[name][quartile]).sum() >= (
                probability - 0.001
            ) * len(values) - 1


def test_first_rows_are_sorted_lexicographically_by_key(rows):
    assert [row.id for row in profile.first_rows(rows, "id").collect()] == sorted(
        ROWS.id
    )[:5]


def test_exact_and_approximate_auc_on_clustered_tied_and_single_class_scores(spark):
    label = ROWS.label[:4000]
    noisy = (ROWS.label + ROWS["tail"].clip(-9, 9))[:4000]
    distributions = {
        "spread": noisy,
        "crowded": 0.5 + noisy / 1e12,
        "few": noisy > 0.5,
        "flat": 0 * noisy,
    }
    files = [
        pd.DataFrame({"file": n, "label": label, "score": 1.0 * s})
        for n, s in distributions.items()
    ]
    files.append(pd.DataFrame({"file": "ones", "label": [1, 1], "score": [0.1, 0.9]}))
    scored_df = spark.createDataFrame(pa.table(pd.concat(files, ignore_index=True)))
    expected = {
        name: auc(label, 1.0 * scores) for name, scores in distributions.items()
    } | {"ones": None}
    for auc_fn, tolerance in (
        (evaluation.exact_auc, 1e-12),
        (evaluation.approximate_auc, 0.005),
    ):
        actual = dict(auc_fn(scored_df, ["file"]).select("file", "auc").collect())
        assert actual == approx(expected, abs=tolerance)


def test_row_numbers_and_running_aggregates_span_partitions(rows):
    groups = ROWS.sort_values("number").groupby("group")
    numbered = to_ordered_pandas(ordering.add_row_numbers(rows, ["number"], ["group"]))
    assert list(numbered.row_no) == list(groups.cumcount().sort_index())
    actual = to_ordered_pandas(
        ordering.add_running_aggregates(
            rows, ["number"], ["group"], ["label"], ["tail"]
        )
    )
    assert list(actual.label_before + actual.label) == list(
        groups.label.cumsum().sort_index()
    )
    assert list(actual.label_total) == list(groups.label.transform("sum").sort_index())
    assert list(actual.tail_so_far) == list(groups["tail"].cummin().sort_index())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, rows, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(0, 2000, 2).select(
        col("id").alias("group"), (-col("id")).alias("fact")
    )
    joined_df = joins.join_lookup(rows, lookup_df, ["group"], how, broadcast_bytes=0)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup_df, "group", how)
    )
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < joined_df.count() / 4


def test_exact_holdout_is_unbiased_and_deterministic(rows):
    def get_holdout_mask(df, seed):
        return to_ordered_pandas(
            df.withColumn("held", splits.exact_holdout(df, "id", 0.8, seed))
        ).held

    mask = get_holdout_mask(rows, 0)
    other_mask = get_holdout_mask(rows, 1)
    assert mask.sum() == other_mask.sum() == math.ceil(0.8 * SIZE)
    assert mask.equals(get_holdout_mask(rows.repartition(5, "tail"), 0))
    for subset in (ROWS.label == 1, ROWS.index < 2000, other_mask):
        assert mask[subset].mean() == approx(0.8, abs=0.04)


def test_shuffled_folds_are_balanced_unbiased_and_deterministic(rows):
    def assign_folds(df):
        return to_ordered_pandas(
            splits.assign_shuffled_folds(df, "id", "label", folds=5, seed=1001)
        ).fold

    fold = assign_folds(rows)
    sizes = pd.crosstab(fold, ROWS.label)
    assert (
        list(sizes.index) == [0, 1, 2, 3, 4] and (sizes.max() - sizes.min() <= 1).all()
    )
    assert (fold == fold.shift()).mean() == approx(0.2, abs=0.02)
    assert fold.equals(assign_folds(rows.repartition(5, "tail")))


def test_segments_span_files_and_line_number_gaps(spark):
    samples = [
        (n // 4, 100_000 * n, n, None if n % 3 == 2 else float(-n)) for n in range(7)
    ]
    schema = (
        "file_id bigint, line_no bigint, acoustic_data smallint, time_to_failure double"
    )
    actual = signal.summarize_segments(
        spark.createDataFrame(samples[::-1] + samples[:2], schema), 3
    )
    assert collect_sorted_rows(actual) == [
        (0, 3, True, 3, 1.0, 1.0, 0, 2, -1.0),
        (1, 3, True, 3, 4.0, 1.0, 3, 5, -4.0),
        (2, 1, False, 1, 6.0, None, 6, 6, -6.0),
    ]
