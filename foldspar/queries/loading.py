"""Queries that read, copy and load the CSV files listed in ``upload_lines``."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from foldspar.functions import file_names
from foldspar.functions.columns import value_array
from foldspar.jobs import run_job
from foldspar.operators import column_types, csv_files, ordering
from foldspar.operators.joins import union_train_test
from foldspar.plans import uploads
from foldspar.plans.feature_blocks import FeatureBlock, write_with_blocks
from foldspar.queries.schema import (
    PASSENGER_SCHEMA,
    READING_SCHEMA,
    UPLOAD_FOLDER_NAME,
    WIDE_CELLS_SQL,
    WIDE_FEATURES,
    WIDE_KEY,
    WIDE_LABEL,
)
from foldspar.settings import CHUNK_ROWS, UploadSettings
from foldspar.sources.outputs import write_json
from foldspar.sources.tables import load, table_path
from foldspar.storage import run_folder

# The numeric columns that the uploaded files NAME_train-N.csv add to the wide tables.
FEATURE_BLOCKS = {
    "ledger": WIDE_FEATURES[:6],
    "signal": ("acoustic_data", "time_to_failure"),
}

# CTEs: the upload plan, and the listed files parsed into lines and typed cells.
CSV_FILES_SQL = r"""
lines AS (SELECT DISTINCT * FROM upload_lines),
named AS (
    SELECT file_path, count(*) AS line_count, max(modified_at) AS modified_at,
           regexp_full_match(file_path, 'drop/[^/]*\.csv') AS is_listed,
           regexp_extract(file_path, '^drop/([^/]*)\.csv$', 1) AS stem,
           contains(stem, 'train') AS is_loaded,
           CASE WHEN is_loaded THEN regexp_replace(stem, '-[0-9]+$', '') END AS table_name,
           CASE WHEN NOT is_loaded THEN NULL WHEN contains(stem, '-0') THEN 'replace'
                WHEN regexp_matches(stem, '-[1-9]') THEN 'append' ELSE 'replace' END AS write_mode
    FROM lines GROUP BY file_path
),
planned AS (
    SELECT *, CASE WHEN is_loaded THEN row_number() OVER turn END AS load_order,
           is_loaded AND count(*) FILTER (write_mode = 'replace')
               OVER (turn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0 AS survives
    FROM named WINDOW turn AS (PARTITION BY table_name ORDER BY modified_at, file_path)
),
contents AS (
    SELECT file_path, line_no, regexp_replace(line_text, '\r$', '') AS content
    FROM lines JOIN named USING (file_path) WHERE is_listed AND content <> ''
),
split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
               FOR c IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS cells
    FROM contents
),
headers AS (SELECT file_path, coalesce(cells, []) AS header FROM split WHERE is_header),
header_cells AS (
    SELECT file_path, generate_subscripts(header, 1)::INT AS ordinal, unnest(header) AS column_name
    FROM headers
),
data_lines AS (
    SELECT file_path, line_no, content, cells, header,
           CASE WHEN cells IS NULL THEN 'quoting'
                WHEN len(cells) <> len(header) THEN 'cell_count' END AS problem
    FROM split JOIN headers USING (file_path) WHERE NOT is_header
),
typed_cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+')
                THEN TRY_CAST(cell AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(cell AS DOUBLE) END AS number,
           CASE WHEN lower(cell) IN ('true', 'false') THEN cell END AS truth,
           coalesce(regexp_full_match(cell, '[0-9]+'), false) AS digits
    FROM (SELECT file_path, line_no, place, header, len(cells) AS width, unnest(cells) AS cell,
                 generate_subscripts(cells, 1) AS ordinal
          FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place
                FROM data_lines WHERE problem IS NULL))
)"""

# The narrowest type of a group of typed cells.
NARROWEST_TYPE_SQL = """
CASE WHEN count(line_no) = 0 THEN 'STRING' WHEN count(whole) = count(line_no) THEN 'INTEGER'
     WHEN count(number) = count(cell) THEN 'FLOAT' WHEN count(truth) = count(line_no) THEN 'BOOLEAN'
     ELSE 'STRING' END"""


def upload_load_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each uploaded file's copy and load flags, target table and write mode."""
    return run_job(spark, "plan", _write_settings_file(spark, sf_dir))


UPLOAD_LOAD_PLAN_SQL = f"""
WITH {CSV_FILES_SQL}
SELECT file_path, split_part(file_path, '/', -1) AS file_name, line_count, is_listed, is_loaded,
       table_name, write_mode, load_order, survives
FROM planned"""


def upload_folder_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the uploaded CSV files to a storage prefix and list the stored objects."""
    return run_job(spark, "copy", _write_settings_file(spark, sf_dir))


UPLOAD_FOLDER_COPY_SQL = f"""
WITH {CSV_FILES_SQL}
SELECT 'landing/' || stem || '.csv' AS object_name, file_path AS source_path,
       sum(strlen(line_text) + 1)::BIGINT AS size_bytes, count(*) AS line_count,
       json_object('name', object_name, 'size', size_bytes)::VARCHAR AS listing
FROM lines JOIN named USING (file_path) WHERE is_listed GROUP BY file_path, stem"""


def upload_folder_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the uploaded training files into typed tables, and summarise each stored column."""
    return run_job(spark, "load", _write_settings_file(spark, sf_dir)).select(
        "table_name",
        "ordinal",
        "column_name",
        (col("column_type") != "STRING").alias("is_numeric"),
        "row_count",
        "filled_count",
        "total",
    )


UPLOAD_FOLDER_LOAD_SQL = f"""
WITH {CSV_FILES_SQL},
leaders AS (
    SELECT table_name, arg_min(file_path, load_order) AS file_path
    FROM planned WHERE survives GROUP BY table_name
),
table_columns AS (
    SELECT table_name, ordinal, column_name, coalesce(digits, false) AS is_numeric,
           count(*) OVER (PARTITION BY table_name) AS width
    FROM leaders JOIN header_cells USING (file_path)
    LEFT JOIN (SELECT * FROM typed_cells WHERE place = 1) USING (file_path, ordinal)
),
loaded AS (SELECT * FROM typed_cells JOIN planned USING (file_path) WHERE survives)
SELECT table_name, ordinal, column_name, is_numeric, count(line_no) AS row_count,
       CASE WHEN is_numeric THEN count(number) ELSE count(cell) END AS filled_count,
       CASE WHEN is_numeric THEN sum(number) END AS total
FROM table_columns LEFT JOIN loaded USING (table_name, ordinal, width)
GROUP BY table_name, ordinal, column_name, is_numeric"""


def direct_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each uploaded CSV file into its own table, with types inferred from all its rows."""
    return run_job(spark, "load-each", _write_settings_file(spark, sf_dir)).select(
        "table_name",
        "ordinal",
        "column_name",
        "column_type",
        "row_count",
        (col("row_count") - col("filled_count")).alias("null_count"),
    )


DIRECT_TABLE_LOAD_SQL = f"""
WITH {CSV_FILES_SQL}
SELECT stem AS table_name, ordinal, column_name, {NARROWEST_TYPE_SQL} AS column_type,
       count(line_no) AS row_count, count(line_no) - count(cell) AS null_count
FROM header_cells JOIN named USING (file_path) LEFT JOIN typed_cells USING (file_path, ordinal)
GROUP BY stem, ordinal, column_name"""


def chunked_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each uploaded CSV file in resumable chunks, and summarise each chunk's columns."""
    return run_job(
        spark, "load-chunks", _write_settings_file(spark, sf_dir, chunk_rows=CHUNK_ROWS)
    )


CHUNKED_CSV_LOAD_SQL = f"""
WITH {CSV_FILES_SQL},
kinds AS (
    SELECT file_path, ordinal, {NARROWEST_TYPE_SQL} AS column_type
    FROM typed_cells GROUP BY file_path, ordinal
)
SELECT stem AS table_name, (place - 1) // {CHUNK_ROWS} + 1 AS chunk_no, ordinal, column_name,
       column_type, count(*) AS row_count, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, count(*) - count(cell) AS null_count,
       sum(number) FILTER (column_type IN ('INTEGER', 'FLOAT')) AS total
FROM header_cells JOIN named USING (file_path) JOIN kinds USING (file_path, ordinal)
JOIN typed_cells USING (file_path, ordinal)
GROUP BY ALL"""


def csv_text_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the string fields or the parse error for each data line of the uploaded CSV files."""
    return _parse_all_files(spark, sf_dir).lines.drop("content")


CSV_TEXT_SCAN_SQL = f"""
WITH {CSV_FILES_SQL}
SELECT file_path, line_no, CASE WHEN problem IS NULL THEN cells END AS cells, problem
FROM data_lines"""


def schema_from_first_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's schema from its first ten rows, and count type mismatches in later rows."""
    return column_types.infer_from_first_rows(_parse_all_files(spark, sf_dir))


SCHEMA_FROM_FIRST_ROWS_SQL = f"""
WITH {CSV_FILES_SQL},
guessed AS (
    SELECT file_path, ordinal, column_name, {NARROWEST_TYPE_SQL} AS column_type
    FROM header_cells
    LEFT JOIN (SELECT * FROM typed_cells WHERE place <= 10) USING (file_path, ordinal)
    GROUP BY file_path, ordinal, column_name
)
SELECT file_path, ordinal, column_name, column_type,
       count(cell) - CASE column_type WHEN 'INTEGER' THEN count(whole)
           WHEN 'FLOAT' THEN count(number) WHEN 'BOOLEAN' THEN count(truth)
           ELSE count(cell) END AS misfit_count
FROM guessed LEFT JOIN typed_cells USING (file_path, ordinal)
GROUP BY file_path, ordinal, column_name, column_type"""


def digit_column_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's schema, treating a column as numeric if its first value is all digits."""
    return column_types.promote_digit_columns(_parse_all_files(spark, sf_dir))


DIGIT_COLUMN_PROMOTION_SQL = f"""
WITH {CSV_FILES_SQL},
counted AS (
    SELECT file_path, ordinal, column_name, bool_or(digits AND place = 1) AS promoted,
           count(line_no) AS n, count(cell) AS filled, count(whole) AS wholes,
           count(number) AS numbers, min(number) AS low, max(number) AS high
    FROM header_cells LEFT JOIN typed_cells USING (file_path, ordinal) GROUP BY ALL
)
SELECT file_path, ordinal, column_name,
       if(promoted, if(wholes = n, 'INTEGER', 'FLOAT'), 'STRING') AS column_type,
       if(promoted, filled - numbers, 0) AS coerced_count, n - filled + coerced_count AS null_count,
       if(promoted, low, NULL) AS min_value, if(promoted, high, NULL) AS max_value
FROM counted"""


def passenger_csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the uploaded passenger files into one typed table, quarantining malformed lines."""
    lines = _load_table_lines(spark, sf_dir, "voyage_train", "voyage_test")
    return uploads.load_by_name(
        lines, PASSENGER_SCHEMA, run_folder(spark, "rejected-passengers")
    )


PASSENGER_CSV_SCAN_SQL = rf"""
WITH {CSV_FILES_SQL}
SELECT file_path,
       max(whole) FILTER (heading = 'passenger_id') AS passenger_id,
       TRY_CAST(max(whole) FILTER (heading = 'survived') AS INT) AS survived,
       TRY_CAST(max(whole) FILTER (heading = 'pclass') AS INT) AS pclass,
       max(cell) FILTER (heading = 'full_name') AS full_name,
       max(cell) FILTER (heading = 'sex') AS sex,
       max(number) FILTER (heading = 'age') AS age,
       TRY_CAST(max(whole) FILTER (heading = 'sibsp') AS INT) AS sibsp,
       TRY_CAST(max(whole) FILTER (heading = 'parch') AS INT) AS parch,
       max(cell) FILTER (heading = 'ticket') AS ticket,
       max(number) FILTER (heading = 'fare') AS fare,
       max(cell) FILTER (heading = 'cabin') AS cabin,
       max(cell) FILTER (heading = 'embarked') AS embarked
FROM (SELECT *, header[ordinal] AS heading FROM typed_cells)
WHERE regexp_full_match(file_path, 'drop/voyage_(train|test)-[0-9]+\.csv')
  AND list_position(header, heading) = ordinal
GROUP BY file_path, line_no"""


def signal_csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the uploaded sensor files with an explicit schema, quarantining invalid lines."""
    folder = run_folder(spark, "signal-files")
    lines = _load_table_lines(spark, sf_dir, "signal_train")
    accepted, rejected = uploads.load_declared(
        lines, READING_SCHEMA, f"{folder}/readings", f"{folder}/quarantine"
    )
    return accepted.drop("line_no").unionByName(
        rejected.select("file_path", col("content").alias("rejected_text")),
        allowMissingColumns=True,
    )


SIGNAL_CSV_SCAN_SQL = rf"""
WITH {CSV_FILES_SQL},
accepted AS (
    SELECT file_path, line_no, true AS fits,
           TRY_CAST(max(whole) FILTER (ordinal = 1) AS SMALLINT) AS acoustic_data,
           max(number) FILTER (ordinal = 2) AS time_to_failure
    FROM typed_cells WHERE width = 2 GROUP BY file_path, line_no
    HAVING count(cell) = (acoustic_data IS NOT NULL)::INT + (time_to_failure IS NOT NULL)::INT
)
SELECT file_path, acoustic_data, time_to_failure, if(fits, NULL, content) AS rejected_text
FROM data_lines LEFT JOIN accepted USING (file_path, line_no)
WHERE regexp_full_match(file_path, 'drop/signal_train-[0-9]+\.csv')"""


def bind_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer join uploaded predictions, which have no ids, to sorted test ids by position."""
    return _bind_guesses_to_ids(spark, sf_dir, "full")


BIND_BY_POSITION_SQL = rf"""
WITH {CSV_FILES_SQL},
ids AS (
    SELECT row_number() OVER (ORDER BY passenger_id) - 1 AS row_no, passenger_id FROM passenger_test
),
guesses AS (
    SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS row_no, content
    FROM data_lines WHERE regexp_full_match(file_path, 'drop/guesses-[0-9]+\.csv')
)
SELECT row_no, passenger_id, CASE content WHEN '0' THEN 0 WHEN '1' THEN 1 END AS guess,
       passenger_id IS NOT NULL AND content IS NOT NULL AS in_both
FROM ids FULL JOIN guesses USING (row_no)"""


def match_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join uploaded predictions to sorted test passenger ids by position."""
    return _bind_guesses_to_ids(spark, sf_dir, "inner").drop("in_both")


MATCH_BY_POSITION_SQL = (
    f"SELECT * EXCLUDE in_both FROM ({BIND_BY_POSITION_SQL}) WHERE in_both"
)


def attach_feature_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the wide tables with uploaded blocks joined by position; return features as arrays."""
    blocks = [
        FeatureBlock(name, _load_table_lines(spark, sf_dir, f"{name}_train"), columns)
        for name, columns in FEATURE_BLOCKS.items()
    ]
    train = load(spark, sf_dir, "wide_train")
    test = load(spark, sf_dir, "wide_test")
    folder = run_folder(spark, "feature-blocks")
    return union_train_test(
        *write_with_blocks(train, test, WIDE_KEY, WIDE_LABEL, blocks, folder)
    ).select(
        "row_no",
        "source",
        WIDE_KEY,
        WIDE_LABEL,
        value_array(WIDE_FEATURES).alias("features"),
        *(value_array(block.attached_names).alias(block.name) for block in blocks),
    )


ATTACH_FEATURE_BLOCKS_SQL = rf"""
WITH {CSV_FILES_SQL}, {WIDE_CELLS_SQL},
base AS (
    SELECT row_number() OVER (ORDER BY source = 'test', id_code) - 1 AS row_no, * FROM wide_rows
),
line_values AS (
    SELECT file_path, line_no, list(number ORDER BY ordinal) AS numbers
    FROM typed_cells GROUP BY file_path, line_no
),
blocks AS (
    SELECT *, row_number() OVER (PARTITION BY block ORDER BY file_path, line_no) - 1 AS row_no
    FROM (SELECT *, regexp_extract(file_path, '^drop/(.*)_train-[0-9]+\.csv$', 1) AS block
          FROM data_lines LEFT JOIN line_values USING (file_path, line_no))
)
SELECT row_no, source, id_code, target, xs AS features,
       [l.numbers[list_position(l.header, c)] FOR c IN {list(FEATURE_BLOCKS["ledger"])}] AS ledger,
       [s.numbers[list_position(s.header, c)] FOR c IN {list(FEATURE_BLOCKS["signal"])}] AS signal
FROM base
JOIN (SELECT * FROM blocks WHERE block = 'ledger') l USING (row_no)
JOIN (SELECT * FROM blocks WHERE block = 'signal') s USING (row_no)"""


def _bind_guesses_to_ids(spark: SparkSession, sf_dir: str, how: str) -> DataFrame:
    ids = load(spark, sf_dir, "passenger_test").select("passenger_id")
    prediction = when(col("content").isin("0", "1"), col("content").try_cast("int"))
    predictions = csv_files.parse_files(
        _load_table_lines(spark, sf_dir, "guesses")
    ).lines.select("file_path", "line_no", prediction.alias("guess"))
    return ordering.bind_columns(
        ordering.add_row_numbers(ids, ["passenger_id"]),
        ordering.add_row_numbers(predictions, ["file_path", "line_no"]).select(
            "row_no", "guess"
        ),
        how,
    )


def _build_settings(spark: SparkSession, sf_dir: str) -> UploadSettings:
    folder = run_folder(spark, "uploads")
    return UploadSettings(
        upload_folder=UPLOAD_FOLDER_NAME,
        lines_table=table_path(sf_dir, "upload_lines"),
        storage_prefix=f"{folder}/landing",
        dataset=f"{folder}/dataset",
    )


def _write_settings_file(spark: SparkSession, sf_dir: str, **overrides: int) -> str:
    path = run_folder(spark, "settings") + ".json"
    write_json(spark, path, asdict(_build_settings(spark, sf_dir)) | overrides)
    return path


def _parse_all_files(spark: SparkSession, sf_dir: str) -> csv_files.CsvFiles:
    return csv_files.parse_files(
        uploads.read_upload_lines(spark, _build_settings(spark, sf_dir))
    )


def _load_table_lines(spark: SparkSession, sf_dir: str, *tables: str) -> DataFrame:
    lines = uploads.read_upload_lines(spark, _build_settings(spark, sf_dir))
    return lines.filter(file_names.is_table_part_file(col("file_path"), *tables))
