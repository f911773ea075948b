"""One-hot encoding with a training-set vocabulary, and neural network input preparation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from foldspar.functions.columns import (
    make_unique_names,
    feature_array,
    numeric_columns,
    quoted,
    value_array,
)
from foldspar.operators.joins import union_train_test
from foldspar.operators.ordering import add_row_numbers

# Every category becomes a column; cardinality above this limit suggests a free-text column.
MAX_INDICATORS = 10_000
_VOCABULARY_ORDER = ("position", "number", "category")


@dataclass(frozen=True)
class Indicator:
    """A 0/1 column ``name`` that is 1 where ``column``, cast to string, equals ``category``."""

    name: str
    column: str
    category: str

    def expression(self) -> Column:
        string_value = col(quoted(self.column)).cast("string")
        return string_value.eqNullSafe(self.category).cast("int").alias(self.name)


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder fitted on training data; unseen categories are encoded as all zeros."""

    columns: tuple[str, ...]
    indicators: tuple[Indicator, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> OneHotEncoder:
        """Learn each column's categories, sorting numbers by value and strings by code point."""
        vocabulary = (
            _melt_categories(train_df, columns).distinct().orderBy(*_VOCABULARY_ORDER)
        )
        rows = vocabulary.take(MAX_INDICATORS + 1)
        if len(rows) > MAX_INDICATORS:
            raise ValueError(
                f"{list(columns)} hold more than {MAX_INDICATORS} categories"
            )
        pairs = [(row.column_name, row.category) for row in rows]
        names = make_unique_names(
            ("_".join(pair) for pair in pairs), taken=train_df.columns
        )
        return cls(
            tuple(columns), tuple(Indicator(n, *pair) for n, pair in zip(names, pairs))
        )

    @property
    def names(self) -> list[str]:
        return [indicator.name for indicator in self.indicators]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with their indicator columns."""
        other_cols = [quoted(name) for name in df.columns if name not in self.columns]
        return df.select(
            *other_cols, *(indicator.expression() for indicator in self.indicators)
        )


def build_vocabulary(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each category; those unseen in training get a null ``feature_name`` and ``slot``."""
    counts = (
        _melt_categories(union_train_test(train_df, test_df), columns, keep=["source"])
        .groupBy("column_name", *_VOCABULARY_ORDER)
        .agg(
            *(
                count_if(col("source") == s).alias(f"{s}_count")
                for s in ("train", "test")
            )
        )
    )
    in_train = col("train_count") > 0
    return add_row_numbers(counts, [in_train.desc(), *_VOCABULARY_ORDER]).select(
        "column_name",
        "category",
        when(in_train, concat_ws("_", "column_name", "category")).alias("feature_name"),
        when(in_train, col("row_no").cast("int")).alias("slot"),
        "train_count",
        "test_count",
    )


def build_network_inputs(
    df: DataFrame, key_col: str, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Return float32 features (nulls filled with 0), the one-hot label and the fill count."""
    one_hot_label = array(
        *((col(quoted(label_col)) == value).cast("float") for value in (0, 1))
    )
    return df.select(
        quoted(key_col),
        feature_array(features).cast("array<float>").alias("features"),
        one_hot_label.alias(f"{label_col}_one_hot"),
        (len(features) - size(array_compact(value_array(features)))).alias(
            "filled_count"
        ),
    )


def _melt_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null cell, with the vocabulary sort keys."""
    numeric_cols = set(numeric_columns(df))
    cells = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            (col(quoted(name)) if name in numeric_cols else lit(0))
            .cast("double")
            .alias("number"),
            col(quoted(name)).cast("string").alias("category"),
        )
        for position, name in enumerate(columns)
    ]
    return df.select(*keep, inline(array(*cells))).filter(col("category").isNotNull())
