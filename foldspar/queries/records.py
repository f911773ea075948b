"""Queries over the training logs and fold scores of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldspar.learners.families import BOOSTER_FAMILIES, CLASSIC_FAMILIES
from foldspar.operators import search_records, training_logs
from foldspar.sources.tables import load

# CTEs: the valid, deduplicated records of each log, and each run's planned iteration count.
LOG_RECORDS_SQL = r"""
records AS (
    SELECT run_id, log_file, string_split(line_text, chr(9)) AS fields,
           TRY_CAST(fields[1] AS INT) AS iteration
    FROM training_log_lines
    WHERE CASE
        WHEN log_file IN ('learn_error.tsv', 'test_error.tsv') THEN regexp_full_match(
            line_text, '[0-9]{1,9}\t[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        WHEN log_file = 'time_left.tsv'
            THEN regexp_full_match(line_text, '[0-9]{1,9}(\t[0-9]{1,9}){2}')
        WHEN log_file = 'meta.tsv' THEN regexp_full_match(line_text, 'iterCount\t[0-9]{1,9}') END
    QUALIFY row_number() OVER (PARTITION BY run_id, log_file, iteration ORDER BY line_no DESC) = 1
),
planned AS (
    SELECT run_id, TRY_CAST(fields[2] AS INT) AS planned_iterations
    FROM records WHERE log_file = 'meta.tsv'
)"""


def training_log_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the losses and timings for each logged iteration of each boosting run."""
    return training_logs.iteration_table(load(spark, sf_dir, "training_log_lines"))


TRAINING_LOG_TABLE_SQL = f"""
WITH {LOG_RECORDS_SQL}
SELECT run_id, iteration,
       (max(fields[2]) FILTER (log_file = 'learn_error.tsv'))::DOUBLE AS learn_loss,
       (max(fields[2]) FILTER (log_file = 'test_error.tsv'))::DOUBLE AS test_loss,
       (max(fields[2]) FILTER (log_file = 'time_left.tsv'))::BIGINT AS passed_ms,
       max(fields[3])::BIGINT AS remaining_ms, planned_iterations
FROM records LEFT JOIN planned USING (run_id) WHERE iteration IS NOT NULL GROUP BY ALL"""


def early_stop_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find where early stopping with a patience of 48 iterations would have ended each run."""
    return training_logs.find_early_stop_points(
        load(spark, sf_dir, "training_log_lines"), wait=48
    )


EARLY_STOP_POINTS_SQL = f"""
WITH {LOG_RECORDS_SQL},
walk AS (
    SELECT run_id, iteration,
           min(struct_pack(loss := fields[2]::DOUBLE, step := iteration))
               OVER (PARTITION BY run_id ORDER BY iteration) AS best
    FROM records WHERE log_file = 'test_error.tsv'
),
stopped AS (
    SELECT *, min(iteration) FILTER (iteration - best.step >= 48) OVER (PARTITION BY run_id)
                  AS stop_iteration,
           coalesce(iteration > stop_iteration, false) AS skipped
    FROM walk
)
SELECT run_id, stop_iteration, max(best.step) FILTER (NOT skipped) AS best_iteration,
       min(best.loss) FILTER (NOT skipped) AS best_loss, best_iteration + 1 AS kept_trees,
       count(*) FILTER (skipped) AS saved_count
FROM stopped GROUP BY run_id, stop_iteration"""


def search_results_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each search candidate's mean score, standard deviation, rank and normalised Gini."""
    return search_records.rank_candidates(load(spark, sf_dir, "fold_scores"))


SEARCH_RESULTS_RANKED_SQL = """
WITH candidates AS (
    SELECT search_id, family, candidate, first(params ORDER BY fold) AS params,
           count(*)::INT AS fold_count, (count(*) - count(score))::INT AS failed_count,
           if(failed_count = 0, avg(score), NULL) AS mean_score,
           if(failed_count = 0, stddev_pop(score), NULL) AS std_score,
           if(count(*) FILTER (metric = 'roc_auc') = count(*), 2 * mean_score - 1, NULL) AS gini
    FROM (SELECT DISTINCT * FROM fold_scores) GROUP BY search_id, family, candidate
)
SELECT * EXCLUDE (gini),
       CASE WHEN mean_score IS NOT NULL THEN rank() OVER (
           PARTITION BY search_id, family ORDER BY round(mean_score, 9) DESC NULLS LAST
       )::INT END AS score_rank,
       gini
FROM candidates"""


def search_winners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best model family and candidate for each hyperparameter search."""
    tie_break_order = (*CLASSIC_FAMILIES, *BOOSTER_FAMILIES)
    return search_records.select_best_candidates(
        load(spark, sf_dir, "fold_scores"), tie_break_order
    )


SEARCH_WINNERS_SQL = f"""
WITH best AS (
    SELECT *, count(*) OVER (PARTITION BY search_id, round(mean_score, 9)) AS tied
    FROM ({SEARCH_RESULTS_RANKED_SQL}) WHERE mean_score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY search_id
        ORDER BY round(mean_score, 9) DESC,
                 list_position(['forest', 'boosting', 'svm', 'voting', 'mlp', 'adaboost',
                                'levelwise', 'symmetric', 'leafwise'], family) NULLS LAST,
                 family, candidate) = 1
)
SELECT search_id, family, candidate, params, mean_score, coalesce(tied, 0)::INT AS tied_count
FROM (SELECT DISTINCT search_id FROM fold_scores) LEFT JOIN best USING (search_id)"""


def search_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total fit time per search and model family, in hours, minutes and seconds."""
    return search_records.sum_fit_durations(load(spark, sf_dir, "fold_scores"))


SEARCH_DURATIONS_SQL = """
WITH totals AS (
    SELECT search_id, family, count(*) AS fit_count,
           count(*) FILTER (fit_seconds >= 0) AS timed_count,
           round_even(coalesce(sum(fit_seconds::DECIMAL(28, 12)) FILTER (fit_seconds >= 0), 0)
                      * 100, 0)::BIGINT AS hundredths
    FROM (SELECT DISTINCT * FROM fold_scores) GROUP BY search_id, family
)
SELECT * EXCLUDE (hundredths), hundredths / 100 AS total_seconds, hundredths // 360000 AS hours,
       (hundredths % 360000 // 6000)::INT AS minutes, hundredths % 6000 / 100 AS seconds
FROM totals"""
