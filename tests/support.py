"""Shared comparison helpers and NumPy reference metrics for the tests."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from foldspar.learners.examples import Examples
from foldspar.queries.schema import WIDE_FEATURES


def run_sql(sql, folder):
    """Run a DuckDB query over the Parquet tables in a folder and return an Arrow table."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return pa.table(connection.sql(sql))


def assert_tables_equal(found, wanted):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert found.column_names == wanted.column_names
    assert [_normalize_type(field.type) for field in found.schema] == [
        _normalize_type(f.type) for f in wanted.schema
    ]
    found_rows = _sorted_rows(found)
    wanted_rows = _sorted_rows(wanted)
    assert len(found_rows) == len(wanted_rows)
    for found_row, wanted_row in zip(found_rows, wanted_rows):
        assert _is_close(found_row, wanted_row), f"{found_row} != {wanted_row}"


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=_sort_key)


def make_examples(spark, x, label, fold=None):
    """Build Examples from a feature matrix, keyed by row number."""
    feature_names = [f"x{i}" for i in range(x.shape[1])]
    table = pa.table(
        {
            "id": np.arange(len(x)),
            "y": label.astype(int),
            **dict(zip(feature_names, x.T)),
        }
    )
    examples = Examples.of(spark.createDataFrame(table), "id", "y", feature_names)
    return examples if fold is None else examples.holding_out(fold)


def read_wide_table(folder, name="wide_train"):
    """Read a wide table into pandas, indexed by ID, with null features filled with 0."""
    table = pd.read_parquet(f"{folder}/{name}.parquet").set_index("id_code")
    return table.fillna(dict.fromkeys(WIDE_FEATURES, 0.0))


def auc(label, score):
    label = np.asarray(label)
    score = np.asarray(score)
    pairwise_diffs = score[label == 1][:, None] - score[label == 0]
    return ((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2).mean()


def f1(label, prediction):
    label = np.asarray(label)
    prediction = np.asarray(prediction)
    return 2 * (label * prediction).sum() / max(label.sum() + prediction.sum(), 1)


def _normalize_type(data_type):
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table):
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _is_close(found, wanted):
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
