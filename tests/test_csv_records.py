"""Tests for reading training CSV files with multiline fields. All data is synthetic."""

import csv
import gzip
import io
import random

import pytest

from foldspar.sources.csv_records import read_records
from foldspar.sources.raw_files import RANGE_BYTES_SETTING
from foldspar.sources.tables import CsvTable, read_csv
from tests.support import collect_sorted_rows


def test_reads_records_spanning_byte_range_boundaries(spark, tmp_path, configure):
    configure(RANGE_BYTES_SETTING, "13")
    rng, expected = random.Random(0), []
    for file_index, line_ending in enumerate(["\n", "\r\n"] * 4):
        cells = [
            "".join(rng.choices('aé,"\n\n\r\\\0 ', k=rng.randrange(25)))
            for _ in range(60)
        ]
        rows = [(f"{file_index}-{i}", cell or None) for i, cell in enumerate(cells)]
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if line_ending == "\n" else csv.QUOTE_MINIMAL
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerows([("i\nd", "note"), *rows])
        content = buffer.getvalue().removesuffix(line_ending) + line_ending * (
            file_index % 3
        )
        encoding = "utf-8-sig" if file_index < 4 else "utf-8"
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode(encoding))
        expected += rows
    (tmp_path / "empty.csv").touch()
    (tmp_path / "_SUCCESS").touch()
    records = read_records(spark, str(tmp_path)).collect()
    assert sorted(tuple(row.cells) for row in records) == sorted(expected)


@pytest.mark.parametrize(
    ("name", "content", "height"),
    [
        ("stray.csv", b'a,b\n5",x\n5","y\nz"\n', '5"'),
        ("packed.csv.gz", gzip.compress(b'a,b\n5,x\n5,"y\nz"\n', mtime=0), "5"),
    ],
    ids=["stray quotes", "compressed"],
)
def test_reads_all_rows_from_unsplittable_files(spark, tmp_path, name, content, height):
    (tmp_path / name).write_bytes(content)
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / name))) == [
        (height, "x"),
        (height, "y\nz"),
    ]


def test_schema_inference_uses_all_values(spark):
    rows = [
        ("9007199254740993", "1", None, "1"),
        ("-2", "1e3", None, "1d"),
        (None,) * 4,
    ]
    raw_df = spark.createDataFrame(
        rows, "id string, x string, unset string, code string"
    )
    table = CsvTable.infer(raw_df)
    assert table.number_types == {"id": "bigint", "x": "double", "unset": "bigint"}
    assert table.misfits == {"code": "1d"}
    assert (9007199254740993, "1", None, "1") in collect_sorted_rows(
        table.typed(as_text=["x"])
    )
