"""Check that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldspar.queries import streams
from foldspar.queries.schema import STREAM_SCHEMAS, WIDE_FEATURES
from foldspar.sources.tables import load, stream_table
from foldspar.streaming import monitors, runtime, segments
from foldspar.streaming.uploads import StreamedTables
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture
def check_in_instalments(spark, odd_dir, tmp_path, configure):
    """Return a function that streams a table in three batches and checks the output against SQL.

    The job restarts for each batch. The second batch's commit is deleted to force a replay.
    """
    configure("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()

    def check(name, job, sql):
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        for batch_id, row_indices in enumerate(
            np.array_split(np.arange(len(table)), 3)
        ):
            pq.write_table(table.take(row_indices), input_dir / f"{batch_id}.parquet")
            output_df = job(
                stream_table(spark, str(input_dir), STREAM_SCHEMAS[name]), str(job_dir)
            )
            if batch_id == 1:
                for commit_file in job_dir.glob("progress/commits/*1*"):
                    commit_file.unlink()
        assert_tables_equal(output_df.toArrow(), run_sql(sql, odd_dir))

    return check


def test_upload_load(spark, check_in_instalments):
    def load_uploads(lines_df, job_dir):
        tables = StreamedTables(spark, job_dir)
        tables.follow(lines_df, "drop")
        return tables.file_counts()

    check_in_instalments("upload_lines", load_uploads, streams.STREAM_UPLOAD_LOAD_SQL)


def test_line_deduplication_uses_one_off_heap_state_entry_per_block(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    output_rows = []
    for line_numbers in (range(0, 3000, 2), [*range(3000), 2**40, -1]):
        df = spark.createDataFrame(
            [("f", n) for n in line_numbers], "file string, line_no long"
        )
        df.write.parquet(str(tmp_path / "inbox"), mode="append")
        stream = stream_table(spark, str(tmp_path / "inbox"), df.schema)
        deduped_df = runtime.deduplicate_line_stream(stream, "file")
        writer = deduped_df.writeStream.foreachBatch(
            lambda batch, _: output_rows.extend(batch.collect())
        )
        runtime.run_stream(spark, writer, str(tmp_path))
    assert sorted(row.line_no for row in output_rows) == [-1, *range(3000), 2**40]
    assert spark.read.format("statestore").load(str(tmp_path / "progress")).count() == 3
    assert list(tmp_path.glob("progress/state/0/*/*.changelog"))


def test_prediction_upsert(check_in_instalments):
    sql = streams.STREAM_PREDICTION_UPSERT_SQL
    check_in_instalments("prediction_rows", monitors.current_predictions, sql)


def test_daily_metrics(spark, odd_dir, check_in_instalments):
    labels_df = load(spark, odd_dir, "wide_train")
    check_in_instalments(
        "prediction_rows",
        lambda df, job_dir: monitors.daily_metrics(df, labels_df, job_dir),
        streams.STREAM_RUNNING_METRICS_SQL,
    )


def test_signal_segments(check_in_instalments):
    sql = streams.STREAM_SIGNAL_SEGMENTS_SQL
    check_in_instalments("acoustic_signal", segments.file_segments, sql)


def test_feature_moments(check_in_instalments):
    check_in_instalments(
        "wide_train",
        lambda df, job_dir: monitors.class_moments(
            df, "target", WIDE_FEATURES, job_dir
        ),
        streams.STREAM_FEATURE_MOMENTS_SQL,
    )


def test_training_progress(check_in_instalments):
    sql = streams.STREAM_TRAINING_PROGRESS_SQL
    check_in_instalments("training_log_lines", monitors.run_progress, sql)


def test_keyed_table_upserts_are_idempotent_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "SNAPSHOT_INTERVAL", 2)
    batches = [[("a", 1), ("b", 1)], [("a", None)], [("c", 3), ("b", 3)]]
    batch_dfs = [
        spark.createDataFrame(rows, "key string, value int") for rows in batches
    ]
    table = runtime.KeyedTable(spark, str(tmp_path), ["key"], batch_dfs[0].schema)
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (0, 1, 1, 2):
        table.upsert(batch_dfs[batch_id], batch_id)
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", 3), ("c", 3)]
