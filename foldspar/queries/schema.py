"""Column roles and explicit streaming schemas for the standard tables."""

WIDE_KEY, WIDE_LABEL = "id_code", "target"
WIDE_FEATURES = tuple(f"var_{i}" for i in range(200))

PASSENGER_KEY = "passenger_id"
PASSENGER_LABEL = "survived"
PASSENGER_NUMERIC_COLUMNS = ("age", "fare")
PASSENGER_CATEGORICAL_COLUMNS = ("pclass", "embarked", "sex", "sibsp", "parch")

UPLOAD_FOLDER_NAME = "drop"

PASSENGER_SCHEMA = (
    "passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, "
    "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
)
READING_SCHEMA = "acoustic_data smallint, time_to_failure double"

_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in WIDE_FEATURES)
STREAM_SCHEMAS = {
    "wide_train": f"id_code string, target int, {_FEATURE_SCHEMA}",
    "wide_test": f"id_code string, {_FEATURE_SCHEMA}",
    "acoustic_signal": f"file_id bigint, line_no bigint, {READING_SCHEMA}",
    "upload_lines": "file_path string, line_no bigint, line_text string, modified_at timestamp",
    "prediction_rows": "file_name string, id_code string, score double, written_at timestamp",
    "training_log_lines": "run_id bigint, log_file string, line_no bigint, line_text string",
}

# CTEs: both wide tables unpivoted to one row per feature value.
WIDE_CELLS_SQL = f"""
wide_rows AS (
    SELECT 'train' AS source, id_code, target, [{", ".join(WIDE_FEATURES)}] AS xs FROM wide_train
    UNION ALL
    SELECT 'test', id_code, NULL, [{", ".join(WIDE_FEATURES)}] FROM wide_test
),
wide_cells AS (
    SELECT *, 'var_' || slot AS feature
    FROM (SELECT source, id_code, target, unnest(xs) AS x, unnest(range(len(xs))) AS slot
          FROM wide_rows)
)"""
