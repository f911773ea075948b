"""Queries that validate, score, compare and blend the prediction files in ``prediction_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldspar.operators import evaluation, predictions
from foldspar.operators.joins import union_train_test
from foldspar.plans.submissions import write_submissions
from foldspar.sources.tables import load
from foldspar.storage import run_folder

_PER_FILE = ["file_name"]

# CTEs: the latest, valid and labelled predictions, and the confusion counts per file.
PREDICTIONS_SQL = """
latest AS (
    SELECT * FROM prediction_rows
    QUALIFY row_number() OVER (PARTITION BY file_name, id_code ORDER BY written_at DESC) = 1
),
usable AS (SELECT *, (score > 0.5)::INT AS guess FROM latest WHERE score BETWEEN 0 AND 1),
scored AS (SELECT usable.*, target FROM usable JOIN wide_train USING (id_code)),
counts AS (
    SELECT file_name, count(*) FILTER (target = 1 AND guess = 1) AS tp,
           count(*) FILTER (target = 0 AND guess = 1) AS fp,
           count(*) FILTER (target = 1 AND guess = 0) AS fn,
           count(*) FILTER (target = 0 AND guess = 0) AS tn
    FROM scored GROUP BY file_name
)"""


def prediction_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and label ROC-AUC for each prediction file."""
    return evaluation.classification_report(
        _confusion_counts_per_file(spark, sf_dir), _PER_FILE
    )


PREDICTION_REPORT_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT file_name, tp + fp + fn + tn AS row_count, (tp + tn) / row_count AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS label_auc
FROM counts"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each prediction file's confusion matrix, with one row per actual class."""
    return evaluation.confusion_table(
        _confusion_counts_per_file(spark, sf_dir), _PER_FILE
    )


CONFUSION_MATRIX_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT file_name, 0 AS actual, tn AS predicted_0, fp AS predicted_1 FROM counts
UNION ALL SELECT file_name, 1, fn, tp FROM counts"""


def best_file_by_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best-scoring prediction file for each selection metric."""
    best = evaluation.best_by_metric(
        _confusion_counts_per_file(spark, sf_dir), "file_name"
    )
    return best.withColumnRenamed("contestant_count", "file_count")


BEST_FILE_BY_METRIC_SQL = f"""
SELECT metric, file_name, best_value, count(*) OVER (PARTITION BY metric) AS file_count
FROM (UNPIVOT (SELECT file_name, accuracy, recall, f1, label_auc AS roc_auc
               FROM ({PREDICTION_REPORT_SQL}))
      ON accuracy, recall, f1, roc_auc INTO NAME metric VALUE best_value)
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY round(best_value, 9) DESC, file_name) = 1"""


def roc_auc_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC and normalised Gini of each prediction file's scores."""
    return evaluation.exact_auc(_load_labelled_predictions(spark, sf_dir), _PER_FILE)


ROC_AUC_EXACT_SQL = f"""
WITH {PREDICTIONS_SQL},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY file_name ORDER BY score)
              + (count(*) OVER (PARTITION BY file_name, score) - 1) / 2 AS middle_rank
    FROM scored
)
SELECT file_name, count(*) FILTER (target = 1) AS positive_count,
       count(*) FILTER (target = 0) AS negative_count,
       (sum(middle_rank * target) - positive_count * (positive_count + 1) / 2)
           / nullif(positive_count * negative_count, 0) AS auc,
       2 * auc - 1 AS gini
FROM ranked GROUP BY file_name"""


def roc_auc_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each prediction file's ROC-AUC to within 0.005, without ranking its scores."""
    return evaluation.approximate_auc(
        _load_labelled_predictions(spark, sf_dir), _PER_FILE, error=0.005
    )


def prediction_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the log loss and sum of squared errors for each prediction file."""
    return evaluation.compute_losses(
        _load_labelled_predictions(spark, sf_dir), _PER_FILE
    )


PREDICTION_LOSSES_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT file_name, count(*) AS row_count, avg(-ln(greatest(p, 1e-15))) AS log_loss,
       count(*) FILTER (p < 1e-15) AS clipped_count, sum(2 * (1 - p) ** 2) AS squared_error
FROM (SELECT file_name, if(target = 1, score, 1 - score) AS p FROM scored) GROUP BY file_name"""


def prediction_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise label agreement between prediction files on their shared ids."""
    return predictions.agreement(load(spark, sf_dir, "prediction_rows"))


PREDICTION_AGREEMENT_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared_count,
       count(*) FILTER (a.guess = b.guess) AS agree_count, agree_count / shared_count AS agreement,
       count(*) FILTER (a.guess > b.guess) AS only_a_positive,
       count(*) FILTER (a.guess < b.guess) AS only_b_positive
FROM usable a JOIN usable b ON a.id_code = b.id_code AND a.file_name < b.file_name
GROUP BY file_a, file_b"""


def prediction_soft_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blend the predictions for each training and test id by averaging scores across files."""
    ids = union_train_test(
        _ids(spark, sf_dir, "wide_train"), _ids(spark, sf_dir, "wide_test")
    )
    blended = predictions.soft_vote(load(spark, sf_dir, "prediction_rows"), ids)
    return blended.select("source", "id_code", "voter_count", "score", "prediction")


PREDICTION_SOFT_VOTE_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT source, id_code, count(score)::INT AS voter_count, avg(score) AS score,
       (round(avg(score), 9) > 0.5)::INT AS prediction
FROM (SELECT 'train' AS source, id_code FROM wide_train
      UNION ALL SELECT 'test', id_code FROM wide_test)
LEFT JOIN usable USING (id_code) GROUP BY source, id_code"""


def submission_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each prediction file covers exactly the test ids with valid scores."""
    df = load(spark, sf_dir, "prediction_rows")
    return predictions.check_completeness(df, _ids(spark, sf_dir, "wide_test"))


SUBMISSION_CHECK_SQL = f"""
WITH {PREDICTIONS_SQL},
checked AS (
    SELECT file_name, count(*) AS id_count, count(*) FILTER (NOT known) AS unknown_count,
           count(*) FILTER (known AND (score IS NULL OR score < 0 OR score > 1)) AS bad_score_count,
           (SELECT count(*) FROM wide_test) - count(*) FILTER (known) AS missing_count
    FROM (SELECT *, id_code IN (SELECT id_code FROM wide_test) AS known FROM latest)
    GROUP BY file_name
)
SELECT *, unknown_count + bad_score_count + missing_count = 0 AS is_valid FROM checked"""


def submission_files_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each file's test predictions as a dated CSV, and return the lines read back."""
    df = load(spark, sf_dir, "prediction_rows")
    return write_submissions(
        df, _ids(spark, sf_dir, "wide_test"), run_folder(spark, "home")
    )


SUBMISSION_FILES_WRITE_SQL = f"""
WITH {PREDICTIONS_SQL},
named AS (
    SELECT file_name,
           'submission/' || split_part(file_name, '.', 1) || '_' || strftime(
               make_timestamp(max(epoch_us(written_at)) OVER (PARTITION BY file_name)), '%Y%m%d'
           ) || '.csv' AS output_name,
           id_code, score AS target
    FROM usable WHERE id_code IN (SELECT id_code FROM wide_test)
)
SELECT * FROM named QUALIFY file_name = min(file_name) OVER (PARTITION BY output_name)"""


def _ids(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return load(spark, sf_dir, table).select("id_code")


def _load_labelled_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    valid_predictions = predictions.get_valid_predictions(
        load(spark, sf_dir, "prediction_rows")
    )
    return predictions.join_labels(valid_predictions, load(spark, sf_dir, "wide_train"))


def _confusion_counts_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        _load_labelled_predictions(spark, sf_dir), _PER_FILE
    )
