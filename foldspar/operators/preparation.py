"""Preprocess raw columns into model features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldspar.functions.columns import quoted
from foldspar.operators.encoding import OneHotEncoder
from foldspar.operators.scaling import Scaler


@dataclass(frozen=True)
class Preparation:
    """Impute numeric nulls with 0 and optionally append scaled, then one-hot encoded, features.

    Once fitted, it produces the same feature columns in the same order for every DataFrame.
    """

    numbers: tuple[str, ...]
    scaler: Scaler | None = None
    encoder: OneHotEncoder | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        scale_on: DataFrame | None = None,
    ) -> Preparation:
        """Fit the encoder on ``train_df`` and, if ``scale_on`` is provided, a scaler on that."""
        require_columns(train_df, [*numeric_cols, *categorical_cols])
        return cls(
            tuple(numeric_cols),
            None if scale_on is None else Scaler.fit(scale_on, numeric_cols),
            OneHotEncoder.fit(train_df, categorical_cols) if categorical_cols else None,
        )

    @property
    def categories(self) -> tuple[str, ...]:
        return self.encoder.columns if self.encoder else ()

    @property
    def features(self) -> list[str]:
        return [
            *self._numeric_features(),
            *(self.encoder.names if self.encoder else ()),
        ]

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the feature columns in a single projection."""
        require_columns(df, [*keep, *self.numbers, *self.categories])
        numeric_exprs = self._numeric_features()
        prepared_df = df.selectExpr(
            *map(quoted, [*keep, *self.categories]),
            *(
                f"coalesce({expr}, 0D) AS {quoted(name)}"
                for name, expr in numeric_exprs.items()
            ),
        )
        return self.encoder.transform(prepared_df) if self.encoder else prepared_df

    def _numeric_features(self) -> dict[str, str]:
        raw_exprs = {name: f"CAST({quoted(name)} AS DOUBLE)" for name in self.numbers}
        return raw_exprs | (self.scaler.copies() if self.scaler else {})


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    if missing := sorted(set(columns) - set(df.columns)):
        raise ValueError(f"the table lacks the columns {missing}")
