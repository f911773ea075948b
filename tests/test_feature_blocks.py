"""Tests for joining feature blocks by row position."""

from foldspar.plans.feature_blocks import FeatureBlock, write_with_blocks
from tests.support import collect_sorted_rows


def block(spark, name, files, columns):
    rows = [
        (path, i, text) for path, lines in files.items() for i, text in enumerate(lines)
    ]
    lines = spark.createDataFrame(
        rows, "file_path string, line_no long, line_text string"
    )
    return FeatureBlock(name, lines, columns)


def write_feature_blocks(spark, folder, *blocks):
    train = spark.createDataFrame(
        [("z9", 1, 0.5), ("z10", 0, None)], "id string, y int, x double"
    )
    test = spark.createDataFrame(
        [("z9", 2.0), ("a", 1.0), ("zz", 3.0)], "id string, x double"
    )
    return write_with_blocks(train, test, "id", "y", blocks, str(folder))


def test_joins_in_lexicographic_order_and_truncates_to_shortest_block(
    spark, tmp_path, many_partitions
):
    # Synthetic files; one line is deliberately malformed.
    files = {
        "b-2.csv": ["x,w,x", "7,8,9", "oops,6,5"],
        "b-10.csv": ["x", "1", "", '2"'],
    }
    sequence_files = {"c-0.csv": ["x", *map(str, range(9))]}
    blocks = block(spark, "b", files, ["x", "w"]), block(
        spark, "c", sequence_files, ["x"]
    )
    train, test = write_feature_blocks(spark, tmp_path, *blocks)
    assert train.columns == ["id", "y", "x", "row_no", "b_x", "b_w", "c_x"]
    assert collect_sorted_rows(train) == [
        ("z10", 0, None, 0, 1, None, 0),
        ("z9", 1, 0.5, 1, None, None, 1),
    ]
    assert collect_sorted_rows(test) == [("a", 1, 2, 7, 8, 2), ("z9", 2, 3, None, 6, 3)]


def test_block_without_files_produces_empty_tables(spark, tmp_path):
    train, test = write_feature_blocks(spark, tmp_path, block(spark, "b", {}, ["x"]))
    assert (
        train.isEmpty()
        and test.isEmpty()
        and test.columns == ["id", "x", "row_no", "b_x"]
    )
