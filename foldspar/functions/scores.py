"""Classification metrics as expressions over the counts ``tp``, ``fp``, ``fn`` and ``tn``.

Precision, recall and F1 are computed for class 1 and default to 0 when undefined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

# Metrics available for model selection.
SELECTABLE_METRICS = ("f1", "recall", "accuracy", "roc_auc")
_COMPARISON_DECIMALS = 9


def predicted_label(score: Column) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5, else 0."""
    return (score > 0.5).cast("int")


def round_for_comparison(value: Column) -> Column:
    """Round a value so that floating-point summation order cannot break a tie."""
    return F.round(value, _COMPARISON_DECIMALS)


def label_metric(name: str) -> Column:
    """Compute a metric from predicted labels; ``roc_auc`` is the mean per-class recall."""
    tp, fp, fn, tn = (col(col_name) for col_name in ("tp", "fp", "fn", "tn"))
    if name == "roc_auc":
        return (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2
    numerator, denominator = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }[name]
    return coalesce(try_divide(numerator, denominator), lit(0.0))
