"""End-to-end tests for the command-line training jobs, using CSV files in a home folder."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, substring_index

from foldspar.__main__ import main
from foldspar.jobs import run_job
from foldspar.learners.perceptron import EpochPhase
from foldspar.operators import training_logs
from foldspar.plans.epoch_training import apply_early_stopping
from foldspar.plans.study import fit_with_stop_rule, run_study
from foldspar.settings import SettingsError, EarlyStoppingSettings, TrainingSettings
from foldspar.sources.outputs import write_csv
from foldspar.sources.text_files import read_lines

FAST_TRAINING_PARAMS = {"trees": 4, "learning_rate": 0.5, "depth": [1, 2]}


@pytest.fixture
def home(tmp_path):
    """Create a home folder of synthetic passenger data where only deck ``A, upper`` survives."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "Person.Id": [f"{i:04}" for i in range(150)],
            "Deck": rng.choice(["A, upper", "B", None], 150),
            "Age": np.where(rng.random(150) < 0.2, np.nan, rng.integers(1, 80, 150)),
            "Name": 'Doe, "Pat"',
        }
    )
    pdf["Survived"] = (pdf.Deck == "A, upper").astype(int)
    (tmp_path / "data").mkdir()
    pdf[:120].to_csv(tmp_path / "data/train.csv", index=False)
    test_pdf = pdf[120:].replace({"B": "unseen"})
    test_pdf[["Name", "Age", "Deck", "Person.Id"]].to_csv(
        tmp_path / "data/test.csv", index=False
    )
    test_pdf[["Person.Id", "Survived"]].to_csv(tmp_path / "answers.csv", index=False)
    return tmp_path


@pytest.fixture
def settings(spark, home):
    def write_settings(**overrides):
        defaults = {
            "home_folder": str(home),
            "id_column": "Person.Id",
            "target": "Survived",
            "categories": ["Deck"],
            "run_date": 20240319,
            "folds": 2,
            "families": ["levelwise"],
            "spaces": {"levelwise": FAST_TRAINING_PARAMS},
        }
        (home / "settings.json").write_text(json.dumps(defaults | overrides))
        return str(home / "settings.json")

    return write_settings


def read_submission(home, date=20240319):
    part_files = sorted(home.glob(f"submission/winner_{date}.csv/part-*"))
    pdf = pd.concat(pd.read_csv(path, dtype=str) for path in part_files)
    return pdf.sort_values("Person.Id", ignore_index=True)


def answers(home):
    return pd.read_csv(home / "answers.csv", dtype=str)


def read_report(home, name):
    return json.loads((home / f"reports/winner_20240319/{name}.json").read_text())


def test_search_writes_dated_model_and_prediction_file(home, settings):
    assert main(["search", settings(scaled_copies=True)]) == 0
    assert read_submission(home).equals(answers(home))
    description = (home / "model/winner_20240319/description.txt").read_text()
    assert "family: levelwise" in description
    assert "features: Age, tc1_Age, tc2_Age, Deck_A, upper, Deck_B" in description
    assert read_report(home, "searches")[0]["best_f1"] == 1

    shutil.move(home / "data/train.csv", home / "elsewhere.csv")
    assert main(["score", settings(output="probability")]) == 0
    scores = read_submission(home).Survived.astype(float)
    assert list(scores > 0.5) == list(answers(home).Survived == "1")
    assert scores.between(0.01, 0.99).all()


def test_selection_stops_after_search_and_resumes_on_later_run_date(home, settings):
    overrides = {
        "families": ["logistic", "levelwise"],
        "holdout_share": 0.5,
        "report_share": 0.5,
    }
    path = settings(**overrides, test_file="/nowhere/test.csv", describe_input=True)
    assert main(["select", path, "--mode", "random_search"]) == 0
    assert not (home / "submission").exists()
    ranking = [
        (row["holdout_score"], row["is_winner"])
        for row in read_report(home, "leaderboard")
    ]
    assert ranking == [(1, True), (1, False)]
    assert (
        read_report(home, "quality")["f1"] == 1
        and read_report(home, "shape")["rows"] == 120
    )

    assert main(["select", settings(run_date="20240401", mode="simple_ml")]) == 0
    assert read_submission(home, 20240401).equals(answers(home))


def test_missing_or_corrupt_model_fails_with_clear_error(home, settings, capsys):
    resume_args = ["select", settings(model_folder=str(home)), "--mode", "simple_ml"]
    assert main(resume_args) == 1
    assert "there is no saved model" in capsys.readouterr().err
    (home / "model.npz").write_bytes(b"made-up bytes that are no model")
    assert main(resume_args) == 1
    assert "is unreadable" in capsys.readouterr().err


def test_fit_writes_parseable_training_logs(spark, home, settings, capsys):
    params = {"trees": 5, "leaves": 3, "depth": 7, "stop_rule": "wait", "stop_wait": 48}
    path = settings(
        families=["leafwise"], spaces={"leafwise": params}, holdout_share=0.5
    )
    fit = run_job(spark, "fit", path)
    assert set(read_report(home, "idle_parameters")[0]["without_effect"]) == {
        "depth",
        "stop_wait",
    }

    lines_df = read_lines(spark, str(home / "reports")).withColumns(
        {"run_id": lit(1), "log_file": substring_index("file_path", "/", -1)}
    )
    iterations = training_logs.iteration_table(lines_df).orderBy("iteration").toPandas()
    assert (
        iterations[["learn_loss", "test_loss"]].to_numpy() == fit.history[:, :2]
    ).all()
    assert (
        list(iterations.planned_iterations) == [5] * 5
        and iterations.remaining_ms.iloc[-1] == 0
    )

    assert main(["score", settings(test_file=str(home / "answers.csv"))]) == 1
    assert "lacks the columns ['Age', 'Deck']" in capsys.readouterr().err


def test_concurrent_trials_match_sequential_trials(spark, home, settings):
    path = settings(draws=2, spaces={"symmetric": FAST_TRAINING_PARAMS})
    sequential = run_job(spark, "study", path, at_once=1).collect()
    assert [entry["trial"] for entry in read_report(home, "trials")] == [0, 1]
    assert run_job(spark, "study", path, at_once=2).collect() == sequential
    (best_params,) = (json.loads(trial.params) for trial in sequential if trial.is_best)
    assert read_report(home, "best_params") == best_params


def test_trial_fits_on_entire_training_split(spark, settings):
    train_sizes = []

    def fit_and_count(candidate, train):
        model, (negatives, positives) = (
            fit_with_stop_rule(candidate, train),
            train.class_counts(),
        )
        train_sizes.append(train.size)
        assert model.start == pytest.approx(np.log(positives / negatives), abs=1e-12)
        # The first stump separates the classes, so each leaf value reflects its training row count.
        p = positives / train.size
        class_counts = train.class_counts()
        expected_leaf_values = (
            0.5 * class_counts * [-p, 1 - p] / (class_counts * p * (1 - p) + 3)
        )
        assert sorted(model.trees.value[1:3]) == pytest.approx(expected_leaf_values)
        return model

    early_stopping = {"stop_rule": ["wait", "threshold"], "stop_wait": 2}
    space = FAST_TRAINING_PARAMS | early_stopping | {"depth": 1, "split_noise": 0}
    config = TrainingSettings.read(
        spark, settings(draws=2, at_once=1, spaces={"symmetric": space})
    )
    trials = run_study(spark, config, fit_and_count).orderBy("trial").collect()
    assert [
        120 - (trial.tp + trial.fp + trial.fn + trial.tn) for trial in trials
    ] == train_sizes


def test_null_markers_and_quoted_newlines_preserve_features_and_rows(
    home, settings, capsys
):
    pdf = pd.read_csv(home / "data/train.csv", dtype=str)
    pdf.loc[3, ["Age", "Name"]] = "null", "Doe,\nPat"
    pdf.to_csv(home / "data/train.csv", index=False, na_rep="NA", encoding="utf-8-sig")
    assert main(["search", settings(describe_input=True)]) == 0
    description = (home / "model/winner_20240319/description.txt").read_text()
    assert "features: Age, Deck_A, upper, Deck_B\n" in description
    assert read_report(home, "shape")["rows"] == 120
    assert list(read_report(home, "left_out_columns")) == ["Name"]

    assert main(["search", settings(numbers=["Age"], null_words=["null"])]) == 1
    assert "no numbers or null_words: {'Age': 'NA'}" in capsys.readouterr().err


def test_epoch_training_saves_mlp_for_scoring(spark, home, settings):
    params = {
        "hidden_layers": "6,4",
        "activation": "tanh",
        "solver": "sgd",
        "learning_rate": 0.3,
    }
    path = settings(spaces={"mlp": params}, epochs=4, rate_decay=0.8, holdout_share=0.3)
    phases = run_job(spark, "train", path).collect()
    assert len(phases) == 8 and {phase.kept_accuracy for phase in phases} == {1}
    assert (
        "hidden_layers: 6,4"
        in (home / "model/winner_20240319/description.txt").read_text()
    )
    assert main(["score", path]) == 0 and read_submission(home).equals(answers(home))


def test_early_stopping_job_keeps_best_validation_epoch(spark, home, settings):
    params = {"hidden_layers": "6", "learning_rate": 0.2}
    path = settings(
        spaces={"mlp": params}, epochs=5, holdout_share=0.3, validation_share=0.3
    )
    epochs = run_job(spark, "settle", path).collect()
    assert [epoch.stop_reason for epoch in epochs] == [None] * 4 + ["limit"]
    assert epochs[0].row_count < 75 and epochs[0].holdout_auc == 1
    assert read_report(home, "training")["kept_epoch"] < 4
    assert (home / "model/winner_20240319/model.npz").exists()


def test_cumulative_small_improvements_do_not_reset_patience():
    config = EarlyStoppingSettings(
        "home", "id", "y", stop_tolerance=0.25, stop_patience=2
    )
    losses = [2, 3, 1.75, 1.6, 1.45, 1.3, 0]
    phases = (
        EpochPhase(epoch, "train", 1, loss, 0) for epoch, loss in enumerate(losses)
    )
    actual = [
        (stalled, reason) for _, stalled, reason in apply_early_stopping(phases, config)
    ]
    assert actual == [
        (0, None),
        (1, None),
        (0, None),
        (1, None),
        (2, None),
        (3, "settled"),
    ]


def test_write_csv_refuses_to_overwrite_unrelated_directory(spark, home):
    with pytest.raises(FileExistsError, match="no earlier output"):
        write_csv(spark.range(1), str(home / "data"))
    assert (home / "data/train.csv").exists()


def test_profile_writes_auxiliary_reports(home, settings):
    assert main(["profile", settings()]) == 0
    report_names = {path.stem for path in home.glob("reports/*/[a-z]*")}
    auxiliary_reports = {
        "first_rows",
        "moment_histograms",
        "class_shares",
        "top_correlations",
    }
    assert report_names == {"shape", "summary"} | auxiliary_reports


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"metric": "precision"}, "metric must be one of"),
        ({"mode": "fast"}, "mode must be one of"),
        ({"folds": 1}, "folds must be from 2"),
        ({"bins": 256}, "bins must be from 2 to 255"),
        ({"folds": "3"}, "folds must be of type"),
        ({"holdout_share": 1.0}, "between 0 and 1"),
        ({"run_date": "today"}, "yyyymmdd"),
        ({"families": ["knn"]}, "families must be of the families"),
        ({"numbers": ["Survived"]}, "more than one role"),
        ({"fold": 3}, "unknown settings"),
        ({"spaces": {"forest": {"tres": 5}}}, "forest has the parameters"),
        ({"spaces": {"forest": {"trees": []}}}, "no value to draw"),
        ({"spaces": {"voting": {"trees": 0}}}, "trees must be above 0"),
        ({"spaces": {"mlp": {"solver": "newton"}}}, "unknown activation or solver"),
    ],
)
def test_invalid_settings_are_rejected(spark, settings, changes, complaint):
    with pytest.raises(SettingsError, match=complaint):
        TrainingSettings.read(spark, settings(**changes))


@pytest.mark.parametrize(("ending", "mark"), [("toml", " ="), ("yml", ":")])
def test_reads_toml_and_yaml_settings(spark, tmp_path, ending, mark):
    if ending == "yml":
        pytest.importorskip("yaml")
    path = tmp_path / f"settings.{ending}"
    path.write_text(f'home_folder{mark} "h"\nid_column{mark} "id"\n')
    assert (
        TrainingSettings.read(spark, str(path), target="y").test_location
        == "h/data/test.csv"
    )
    with pytest.raises(SettingsError, match="lacks the setting target"):
        TrainingSettings.read(spark, str(path))
    path.write_text(f'home_folder{mark} ""h"')
    with pytest.raises(SettingsError, match="malformed"):
        TrainingSettings.read(spark, str(path))
