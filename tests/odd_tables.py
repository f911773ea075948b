"""A small set of the standard tables, full of awkward rows.

All of it is made up for the tests, including the deliberately damaged CSV and log lines.
"""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldspar.queries.schema import WIDE_FEATURES

_ARROW_TYPES = {
    "s": pa.string(),
    "h": pa.int16(),
    "i": pa.int32(),
    "l": pa.int64(),
    "d": pa.float64(),
    "t": pa.timestamp("us", "UTC"),
}

# Path relative to the upload folder -> (modification hour, lines).
UPLOADS = {
    "signal_train-0.csv": (
        1,
        [
            "",
            "acoustic_data,time_to_failure\r",
            "12,1.5\r",
            "+7,.5",
            "40000,1",
            "3.5,1",
            ",",
            "\r",
        ]
        + [
            "-32768,1e-3",
            "1,NaN",
            "1,1d",
            " 1,2",
            '"4","5."',
            "1,2,3",
            '1,"2',
            "12,1.5",
            "٣,1",
        ],
    ),
    "signal_train-1.csv": (2, ["acoustic_data,time_to_failure,extra", "1,2,3", "4,5"]),
    "signal_train-10.csv": (2, ["acoustic_data,time_to_failure", "5,6"]),
    "signal_train-2.csv": (0, ["acoustic_data,time_to_failure", "9,9"]),
    "voyage_train-0.csv": (
        1,
        [
            "age,passenger_id,survived,full_name,age,pclass",
            '22,1,0,"Doe, Mx. ""Pat""",99,3000000000',
            'x,1,1, Zoë \\ ,,""',
            '1,99999999999999999999,1,a"b,1,1',
            "1,99999999999999999999,2.0,null,1,007",
        ],
    ),
    "voyage_test-0.csv": (1, ["passenger_id,fare", "7,8.25", "7,8.25"]),
    "empty_train-0.csv": (1, ["a,b"]),
    "empty_train-1.csv": (1, ["c,d", "1,2"]),
    "blank_train.csv": (1, ["", "\r"]),
    "broken_train-0.csv": (1, ['a,"b', "1,2"]),
    "names_train-01.csv": (
        3,
        ["id,ID,,table_name,a.b `c`,flag", "007,1,2,3,4,TRUE", "x,,-3,4,5,false"]
        + [f"{n},{n},{n},{n},{n},True" for n in range(10)]
        + ["1.5,y,9223372036854775808,1e3,,maybe"],
    ),
    "names_train-5.csv": (2, ["gone", "1"]),
    "é 100% [a]=b:c+train.csv": (1, ["only", "1", '""', "a\rb", "x" * 70_000]),
    "_train.csv": (1, ["a", "1"]),
    "0012.csv": (1, ["a", "true"]),
    "Train-0.csv": (1, ["a", "1"]),
    "notes_train.txt": (1, ["a", "1"]),
    "loud_train.CSV": (1, ["a", "1"]),
    "old/signal_train-0.csv": (9, ["a", "1"]),
    "guesses-2.csv": (1, ["guess", "1", "0\r", "", "1 ", '"1"']),
    "guesses-10.csv": (1, ["guess", "0", "1,1"]),
}

# Log lines keyed by (run ID, log file).
LOGS = {
    (1, "learn_error.tsv"): [
        "iter\tLogloss",
        "0\t0.6",
        "1\tnan",
        "1 .5",
        "2\t.4",
        "0\t.7",
        "3\t",
    ],
    (1, "test_error.tsv"): [
        "0\t0.5",
        "1\t0.4",
        "2\t0.4",
        "48\t.45",
        "49\t.4",
        "50\t.1",
        "60\t1",
    ],
    (1, "time_left.tsv"): ["0\t10\t90", "1\t20", "2\t30\t1234567890", "7\t70\t0"],
    (1, "meta.tsv"): ["name\tx", "iterCount\t100", "iterCount\t3", "iterCount\tmany"],
    (2, "test_error.tsv"): ["5\t0.5", "100\t0.4", "100\t4e-1\r", ""],
    (3, "meta.tsv"): ["iterCount\t10"],
    (4, "notes.tsv"): ["0\t0.5"],
}


def write_tables(tables, folder):
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def make_edge_case_tables():
    rng = np.random.default_rng(7)
    unique_tables = {
        **_make_wide_tables(rng),
        **_make_passenger_tables(),
        "start_weights": _make_weights(rng),
    }
    tables_to_skew = {
        "acoustic_signal": _make_signal(),
        "upload_lines": _make_upload_lines(),
        "prediction_rows": _make_predictions(rng),
        "training_log_lines": _make_log_lines(),
        "fold_scores": _make_fold_scores(),
    }
    return unique_tables | {
        name: _add_skewed_duplicates(table, rng)
        for name, table in tables_to_skew.items()
    }


def make_learnable_tables():
    """Return the edge-case tables with enough extra training rows to fit a model."""
    rng = np.random.default_rng(8)
    tables = make_edge_case_tables()
    target = (np.arange(1000) % 8 == 0).astype(np.int32)
    x = rng.normal(size=(len(target), len(WIDE_FEATURES)))
    x[:, 100:110] += 1.2 * target[:, None]
    x *= rng.uniform(0.3, 3, len(WIDE_FEATURES))
    x[rng.random(x.shape) < 0.02] = np.nan
    x[:, 0], x[:, 1], x[5], x[6] = 0.1, np.nan, np.nan, np.nan
    x[9] = x[10]
    columns = {
        name: pa.array(values, from_pandas=True)
        for name, values in zip(WIDE_FEATURES, x.T)
    }
    wide = pa.table(
        {"id_code": [f"tr_{n}" for n in range(len(x))], "target": target, **columns}
    )

    edge_cases = tables["passenger_train"]
    resampled = edge_cases.take(rng.integers(0, len(edge_cases), 2000)).to_pydict()
    resampled["passenger_id"] = np.arange(100, 2100)
    resampled["survived"] = np.array(resampled["survived"]) ^ (rng.random(2000) < 0.15)
    resampled["age"] = rng.uniform(0, 80, 2000)
    passengers = pa.concat_tables([edge_cases, pa.table(resampled, edge_cases.schema)])
    return tables | {"wide_train": wide, "passenger_train": passengers}


def _table(schema, rows):
    fields = [column.split(":") for column in schema.split()]
    return pa.table(
        {
            n: pa.array(v, _ARROW_TYPES[type_code])
            for (n, type_code), v in zip(fields, zip(*rows))
        }
    )


def _timestamp_at_hour(hours):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def _add_skewed_duplicates(table, rng):
    """Return the rows in random order, with some duplicated and one making up a third of the table."""
    indices = np.arange(len(table))
    return table.take(
        rng.permutation([*indices, *indices[::3], *[2] * (2 * len(indices) // 3)])
    )


def _make_wide_tables(rng):
    x = rng.normal(size=(37, len(WIDE_FEATURES))).round(2)
    x[:, 0], x[:, 1], x[1:, 2], x[:30, 3] = 0.1, np.nan, np.nan, np.nan
    x[:, 4], x[:, 6] = -2 * x[:, 5], 1e3 + x[:, 6]
    x[::2, 7], x[1::2, 8], x[1::2, 9] = np.nan, np.nan, 0.3
    x[3], x[31] = x[4], 50 * x[31]
    for row, non_null_count in ((32, 0), (33, 1), (34, 2), (35, 3), (36, 5)):
        x[row] = np.nan
        x[row, 20 : 20 + non_null_count] = 0.1
    columns = {
        name: pa.array(x[:, i], from_pandas=True)
        for i, name in enumerate(WIDE_FEATURES)
    }
    ids = [
        *(f"tr_{n}" for n in range(30)),
        "tr_1",
        *(f"te_{n}" for n in range(5)),
        'te, "é" ',
    ]
    target = pa.array((np.arange(37) % 4 == 0).astype(np.int32))
    table = pa.table({"id_code": ids, "target": target, **columns})
    return {"wide_train": table[:30], "wide_test": table[30:].drop_columns("target")}


def _make_passenger_tables():
    table = _table(
        "passenger_id:l survived:i pclass:i full_name:s sex:s age:d sibsp:i parch:i ticket:s "
        "fare:d cabin:s embarked:s",
        [
            (1, 0, 3, "Doe, Pat", "male", 22.0, 10, 0, "A", 0.0, None, None),
            (2, 1, 1, "", "Male", None, 2, -1, "A", 7.25, " ", None),
            (3, 1, None, None, "female ", None, 2, None, None, 7.25, None, None),
            (4, 0, 3, "Zoë", "fé.male", None, None, 0, "B", 500.0, "C1", None),
            (4, 0, 2, "Roe", "female", None, 2, 9, "B", None, None, "S"),
            (30, 0, None, None, None, None, None, None, None, None, None, None),
            (-5, 0, 3, "Poe", "male", None, 10, 0, "C", 1.5, None, ""),
        ],
    )
    return {
        "passenger_train": table[:4],
        "passenger_test": table[4:].drop_columns("survived"),
    }


def _make_weights(rng):
    connections = [(1, i, j) for i in range(0, 200, 7) for j in range(0, 100, 9)]
    connections += [(2, j, output) for j in range(0, 100, 3) for output in (0, 1)]
    rows = [(*connection, rng.normal()) for connection in connections]
    return _table("layer:i from_unit:i to_unit:i weight:d", rows)


def _make_signal():
    line_numbers = [-70, 0, 1, 2, 63, 64, 65_535, 65_536, 150_000, 150_001, 2**40]
    readings = [-32768, 32767, 0, None, 5, 5, -1, 6553, None, 3, 3]
    rows = [
        (1, n, v, None if v == 3 else 1 / (100 + n))
        for n, v in zip(line_numbers, readings)
    ]
    rows += [(2, 1, None, None), (2, 5, None, 2.0)]
    rows += [(10, 7, 4, 1.0), (10, 8, 4, None), (0, 1, 9, 0.0)]
    return _table("file_id:l line_no:l acoustic_data:h time_to_failure:d", rows)


def _make_upload_lines():
    rows = [
        (f"drop/{name}", 3 * i + 1, line, _timestamp_at_hour(hour))
        for name, (hour, lines) in UPLOADS.items()
        for i, line in enumerate(lines)
    ]
    return _table("file_path:s line_no:l line_text:s modified_at:t", rows)


def _make_predictions(rng):
    rows = [("cv_a.csv", f"tr_{n}", round(rng.random(), 1), n) for n in range(30)]
    rows += [("cv_a.csv", "tr_0", None, 99), ("cv_a.csv", "tr_5", 1.5, 99)]
    rows += [("cv_a.csv", "tr_6", 0.9, -99)]
    rows += [("cv_a.csv", "TR_7", 1.0, 0), ("cv_a.csv", "tr_7 ", 0, 0)]
    rows += [("cv_hard.csv", f"tr_{n}", float(n % 3 == 0), 23.99) for n in range(20)]
    rows += [
        (f"cv_flat{suffix}.csv", f"tr_{n}", 0.5, 0) for n in range(9) for suffix in "aB"
    ]
    rows += [("cv_zeros.csv", f"tr_{n}", 0.1 * n, 0) for n in (2, 3, 7)]
    rows += [("useless.csv", "te_0", None, 0), ("useless.csv", "te_1", -0.1, 0)]
    test_ids = ["tr_1", *(f"te_{n}" for n in range(5)), 'te, "é" ']
    for name in ("final.v1.csv", "final.v2.csv", "final [é]*"):
        rows += [(name, id_code, rng.random() / 1e7, 30) for id_code in test_ids]
    timestamped_rows = [(*row[:3], _timestamp_at_hour(row[3])) for row in rows]
    return _table("file_name:s id_code:s score:d written_at:t", timestamped_rows)


def _make_log_lines():
    rows = [
        (*key, i, line, _timestamp_at_hour(0))
        for key, lines in LOGS.items()
        for i, line in enumerate(lines)
    ]
    return _table("run_id:l log_file:s line_no:l line_text:s logged_at:t", rows)


def _make_fold_scores():
    candidates = [
        (1, "svm", 0, "roc_auc", [0.1, 0.2, 0.3]),
        (1, "svm", 1, "roc_auc", [0.3, 0.2, 0.1]),
        (1, "svm", 2, None, [0.1]),
        (1, "forest", 5, "f1", [0.2]),
        (1, "forest", 0, "f1", [0.9, None]),
        (2, "mlp", 0, "ROC_AUC", [None, None]),
        (3, "zebra", 0, "f1", [0.5]),
        (3, "bayes", 0, "f1", [0.5]),
        (3, "Other", 1, "f1", [0.5]),
    ]
    fit_seconds = [3599.994, -1.0, 90_000.5]
    rows = [
        (
            search_id,
            family,
            candidate,
            fold,
            f'{{"fold": {fold}}}' if fold or candidate else None,
        )
        + (
            metric,
            score,
            fit_seconds[fold] if score else None,
            _timestamp_at_hour(fold),
        )
        for search_id, family, candidate, metric, scores in candidates
        for fold, score in enumerate(scores)
    ]
    schema = "search_id:l family:s candidate:i fold:i params:s metric:s score:d fit_seconds:d"
    return _table(f"{schema} finished_at:t", rows)
