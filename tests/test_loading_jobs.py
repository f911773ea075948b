"""Tests for the copy and load jobs on real folders, including reruns and resumed loads."""

import json
import os
import shutil

import pytest

from foldspar.jobs import run_job
from foldspar.plans import chunked_load
from foldspar.plans.chunked_load import chunk_summary, load_in_chunks
from foldspar.settings import SettingsError
from foldspar.sources.datasets import Dataset
from foldspar.sources.raw_files import RANGE_BYTES_SETTING
from tests.support import collect_sorted_rows

# Synthetic files ordered by modification time; one line is deliberately malformed.
FILES = {
    "sales_train-3.csv": b"id,note\n99,stale\n",
    "sales_train-0.csv": b'id,note\r\n007,"a,b"\r\n\r\n8,broken"\r\n',
    "sales_train-1.csv": b"id,note\n"
    + b"".join(b"%d,n\n" % n for n in range(100, 400)),
    "sales test+é.csv": "id\n-1\n".encode(),
    "sales_marked_train.csv": b"\xef\xbb\xbfid,note\n1,no line feed",
    "sales_empty_train.csv": b"",
    "sales_bytes%41.csv": b"\xff\xfe\0" * 700 + b"\n\n",
    "_sales_train.csv": b"id\n2\n",
    ".sales_train.csv": b"id\n3\n",
    "readme_train.txt": b"id\n1\n",
    "old/sales_train-0.csv": b"id\n1\n",
}


@pytest.fixture
def settings(tmp_path, configure, many_partitions):
    configure(RANGE_BYTES_SETTING, "512")
    (tmp_path / "drop/old").mkdir(parents=True)
    for mtime_offset, (name, content) in enumerate(FILES.items()):
        (tmp_path / "drop" / name).write_bytes(content)
        os.utime(tmp_path / "drop" / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    folders = {
        "upload_folder": "drop",
        "storage_prefix": "landing",
        "dataset": "warehouse/raw",
    }
    config = {setting: str(tmp_path / folder) for setting, folder in folders.items()}
    (tmp_path / "settings.json").write_text(json.dumps(config))
    return str(tmp_path / "settings.json")


def stored(base_dir, name):
    part_files = sorted(
        (base_dir / f"landing/file_name={name.replace('%', '%25')}").glob("part-*")
    )
    return b"".join(part_file.read_bytes() for part_file in part_files)


def test_copies_are_byte_for_byte(spark, tmp_path, settings):
    listing = run_job(spark, "copy", settings).collect()
    expected_files = {
        name: data
        for name, data in FILES.items()
        if name.endswith(".csv") and "/" not in name
    }
    sizes = {
        f"landing/{name}": len(content) for name, content in expected_files.items()
    }
    assert {row.object_name: row.size_bytes for row in listing} == sizes
    assert sorted(run_job(spark, "copy", settings).collect()) == sorted(listing)
    for name, content in expected_files.items():
        assert stored(tmp_path, name) == content


def test_shorter_file_overwrites_previous_copy(spark, tmp_path, settings):
    run_job(spark, "copy", settings)
    (tmp_path / "drop/sales_train-1.csv").write_bytes(b"id\n5")
    listing = {
        row.object_name: row for row in run_job(spark, "copy", settings).collect()
    }
    assert stored(tmp_path, "sales_train-1.csv") == b"id\n5"
    assert listing["landing/sales_train-1.csv"][2:4] == (4, 2)


def test_load_writes_typed_tables_idempotently(spark, tmp_path, settings):
    for _ in range(2):
        run_job(spark, "load", settings)
        dataset = Dataset(spark, str(tmp_path / "warehouse/raw"))
        table = dataset.table("sales_train")
        assert table.dtypes == [("id", "bigint"), ("note", "string")]
        assert collect_sorted_rows(table) == [
            (7, "a,b"),
            *((n, "n") for n in range(100, 400)),
        ]
        rejected_df = dataset.rejected().select("line_no", "content", "problem")
        assert collect_sorted_rows(rejected_df) == [(4, '8,broken"', "quoting")]
        assert dataset.table("sales_marked_train").toArrow().to_pylist() == [
            {"id": 1, "note": "no line feed"}
        ]
        hidden_files_df = dataset.table("_sales_train").union(
            dataset.table(".sales_train")
        )
        assert collect_sorted_rows(hidden_files_df) == [(2,), (3,)]


def test_header_only_file_truncates_table(spark, tmp_path, settings):
    run_job(spark, "load-each", settings)
    (tmp_path / "drop/sales_train-1.csv").write_bytes(b"code,amount\n")
    run_job(spark, "load-each", settings)
    table = Dataset(spark, str(tmp_path / "warehouse/raw")).table("sales_train-1")
    assert table.columns == ["code", "amount"] and table.collect() == []


def chunk_sizes(summary, table_name):
    return collect_sorted_rows(
        summary.filter(summary.table_name == table_name).select("chunk_no", "row_count")
    )


def test_chunked_load_of_arbitrary_csv_is_idempotent(
    spark, tmp_path, settings, configure
):
    configure(RANGE_BYTES_SETTING, "100")
    lines = [
        'line_no,"a.b,c",ok',
        *(f'{n},"x, ""{n}""",true' for n in range(25)),
        "too,few",
    ]
    (tmp_path / "drop/_long.csv").write_text("\n".join(lines))
    for _ in range(2):
        summary = run_job(spark, "load-chunks", settings, chunk_rows=10).filter(
            "ordinal = 1"
        )
        assert chunk_sizes(summary, "_long") == [(1, 10), (2, 10), (3, 5)]
    dataset = Dataset(spark, str(tmp_path / "warehouse/raw"))
    table = dataset.table("_long")
    assert table.columns == ["line_no", "line_no_2", "a.b,c", "ok", "chunk_no"]
    assert collect_sorted_rows(table) == [
        (n + 2, n, f'x, "{n}"', True, n // 10 + 1) for n in range(25)
    ]
    assert (
        dataset.rejected().filter("table_name = '_long'").first().content == "too,few"
    )
    (part_file,) = tmp_path.glob("landing/table_name=_long/chunk_no=3/part-*")
    numbered_lines = [f"{i + 1},{lines[i]}" for i in range(21, 26)]
    assert part_file.read_text().splitlines() == [
        f"line_no,{lines[0]}",
        *numbered_lines,
    ]


def test_resumed_folder_load_writes_only_missing_chunks(spark, tmp_path, settings):
    full_summary = collect_sorted_rows(
        run_job(spark, "load-chunks", settings, chunk_rows=100)
    )
    for folder, chunk_no in (
        ("landing", 3),
        ("warehouse/raw/tables", 2),
        ("warehouse/raw/tables", 3),
    ):
        shutil.rmtree(
            tmp_path / folder / f"table_name=sales_train-1/chunk_no={chunk_no}"
        )
    existing_files = set(tmp_path.rglob("chunk_no=*/part-*"))
    assert (
        collect_sorted_rows(run_job(spark, "load-chunks", settings, chunk_rows=100))
        == full_summary
    )
    assert existing_files < set(tmp_path.rglob("chunk_no=*/part-*"))
    with pytest.raises(SettingsError, match="holds chunks of 100 rows"):
        run_job(spark, "load-chunks", settings, chunk_rows=7)


def test_write_error_fails_job(spark, tmp_path, settings):
    (tmp_path / "warehouse").write_text("a file where the data set should be")
    with pytest.raises(OSError, match="cannot create"):
        run_job(spark, "load", settings)


def test_resumed_chunked_load_writes_only_missing_chunks(spark, tmp_path):
    rows = [(n // 9, 2 * n, n, None) for n in range(25)]
    schema = (
        "file_id bigint, line_no bigint, acoustic_data smallint, time_to_failure double"
    )
    signal = spark.createDataFrame(rows + rows[:7], schema)
    paths = str(tmp_path / "pieces"), str(tmp_path / "table")
    full_summary = collect_sorted_rows(
        chunk_summary(load_in_chunks(signal, *paths, chunk_rows=10))
    )
    assert [chunk[1] for chunk in full_summary] == [10, 10, 5]
    (part_file,) = tmp_path.glob("pieces/chunk_no=1/*.csv")
    assert part_file.read_text().startswith(
        "file_id,line_no,acoustic_data,time_to_failure\n0,0,0,\n"
    )

    for partition_dir in ("pieces/chunk_no=3", "table/chunk_no=2", "table/chunk_no=3"):
        shutil.rmtree(tmp_path / partition_dir)
    existing_files = sorted(tmp_path.glob("*/chunk_no=1/part-*"))
    assert (
        collect_sorted_rows(
            chunk_summary(load_in_chunks(signal, *paths, chunk_rows=10))
        )
        == full_summary
    )
    assert sorted(tmp_path.glob("*/chunk_no=1/part-*")) == existing_files


def test_chunked_load_ignores_uncommitted_files(spark, tmp_path):
    schema = (
        "file_id bigint, line_no bigint, acoustic_data smallint, time_to_failure double"
    )
    signal = spark.createDataFrame([(1, n, n, None) for n in range(5)], schema)
    # Simulate a finished task's output when the application dies before the job is committed.
    uncommitted_dir = (
        tmp_path / "table/_temporary/0/task_202403190000_0001_m_000000/chunk_no=1"
    )
    signal.coalesce(1).write.parquet(str(uncommitted_dir))
    table = load_in_chunks(signal, str(tmp_path / "pieces"), str(tmp_path / "table"))
    assert collect_sorted_rows(table.drop("chunk_no")) == collect_sorted_rows(signal)


@pytest.mark.parametrize(
    ("chunk_rows", "task_rows"), [(7, 2**19), (64, 50), (100, 2**19)]
)
def test_chunked_load_shuffles_samples_once(
    spark, tmp_path, configure, monkeypatch, capsys, chunk_rows, task_rows
):
    line_numbers = [*range(-3, 70), *range(65_500, 65_700, 3), 2**40]
    rows = [
        (file_id, line_no, line_no % 9, 0.5)
        for file_id in (2, 5)
        for line_no in line_numbers
    ]
    schema = (
        "file_id bigint, line_no bigint, acoustic_data smallint, time_to_failure double"
    )
    signal = spark.createDataFrame(rows[::-1] + rows[::4], schema)
    write = chunked_load.by_partition
    monkeypatch.setattr(
        chunked_load, "by_partition", lambda *args: args[0].explain() or write(*args)
    )
    monkeypatch.setattr(
        "foldspar.operators.ordering._TASK_ROWS", task_rows, raising=False
    )
    configure("spark.sql.files.maxPartitionBytes", 500)
    table = load_in_chunks(
        signal, str(tmp_path / "pieces"), str(tmp_path / "table"), chunk_rows
    )
    assert collect_sorted_rows(table) == [
        (*row, i // chunk_rows + 1) for i, row in enumerate(rows)
    ]
    assert len(list(tmp_path.glob("table/*/part-*"))) == -(-len(rows) // chunk_rows)
    deduplicates_first = task_rows < len(line_numbers)
    assert (
        capsys.readouterr().out.count("Exchange hashpartitioning")
        == 1 + deduplicates_first
    )
