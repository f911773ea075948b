"""Job settings, loaded from a YAML, TOML or JSON file and validated before the job starts."""

from __future__ import annotations

import json
import re
import tomllib
from collections import Counter
from dataclasses import MISSING, dataclass, field, fields
from datetime import UTC, datetime
from typing import Any, Self, get_type_hints

from pyspark.sql import SparkSession

from foldspar import storage
from foldspar.functions.scores import SELECTABLE_METRICS
from foldspar.learners.binning import DEFAULT_BINS, MAX_BINS
from foldspar.learners.families import FAMILIES
from foldspar.learners.search import Candidate
from foldspar.learners.spaces import SearchSpace, parse_space
from foldspar.sources.tables import NULL_VALUES

# In order: search and predict; search and save only; load the best model, refit and predict.
MODES = ("all", "random_search", "simple_ml")
OUTPUTS = ("label", "probability")
MAX_FOLDS = 100
CHUNK_ROWS = 262_144


class SettingsError(ValueError):
    """Raised when settings are unreadable, inconsistent or incompatible with the tables."""


@dataclass(frozen=True)
class Settings:
    @classmethod
    def read(cls, spark: SparkSession, path: str, **overrides: Any) -> Self:
        config = (
            _parse_settings(path, storage.read_bytes(spark, path).decode()) | overrides
        )
        if unknown := set(config) - {setting.name for setting in fields(cls)}:
            raise SettingsError(f"unknown settings in {path}: {sorted(unknown)}")
        for setting in fields(cls):
            is_required = (
                setting.default is MISSING and setting.default_factory is MISSING
            )
            if is_required and setting.name not in config:
                raise SettingsError(f"{path} lacks the setting {setting.name}")
        return cls(**config)

    def __post_init__(self) -> None:
        for name, expected_type in get_type_hints(type(self)).items():
            self._check(
                name,
                isinstance(getattr(self, name), expected_type),
                f"of type {expected_type}",
            )

    def require(self, name: str) -> Any:
        """Return an optional setting, raising ``SettingsError`` if it is unset or empty."""
        if not getattr(self, name):
            raise SettingsError(f"this job needs the setting {name}")
        return getattr(self, name)

    def _check(self, name: str, is_valid: bool, expected: str) -> None:
        if not is_valid:
            raise SettingsError(
                f"{name} must be {expected}, not {getattr(self, name)!r}"
            )


@dataclass(frozen=True)
class UploadSettings(Settings):
    """Upload settings. ``lines_table`` is a Parquet table of lines to read instead of the folder."""

    upload_folder: str
    storage_prefix: str | None = None
    dataset: str | None = None
    lines_table: str | None = None


@dataclass(frozen=True)
class ChunkSettings(UploadSettings):
    """Settings for the job that loads each file in chunks of ``chunk_rows`` rows."""

    chunk_rows: int = CHUNK_ROWS

    def __post_init__(self) -> None:
        super().__post_init__()
        self._check("chunk_rows", self.chunk_rows >= 1, "at least 1")


@dataclass(frozen=True)
class TrainingSettings(Settings):
    """Settings for the profiling, training and scoring jobs. See the README for each field."""

    home_folder: str
    id_column: str
    target: str
    training_file: str | None = None
    test_file: str | None = None
    model_folder: str | None = None
    submission_file: str | None = None
    name: str = "winner"
    run_date: str | int = field(default_factory=lambda: f"{datetime.now(UTC):%Y%m%d}")

    null_words: list = field(default_factory=lambda: list(NULL_VALUES))
    multiline_cells: bool | None = None
    numbers: list | None = None
    categories: list = field(default_factory=list)
    scaled_copies: bool = False
    describe_input: bool = False

    mode: str = "all"
    metric: str = "f1"
    output: str = "label"
    families: list | None = None
    at_once: int = 6
    spaces: dict = field(default_factory=dict)
    draws: int = 10
    folds: int = 3
    bins: int = DEFAULT_BINS
    report_auc: bool = False
    holdout_share: float = 0.8
    report_share: float | None = None
    epochs: int = 25
    rate_decay: float | int = 0.9
    seed: int = 0

    def __post_init__(self) -> None:
        super().__post_init__()
        for name, choices in (
            ("mode", MODES),
            ("metric", SELECTABLE_METRICS),
            ("output", OUTPUTS),
        ):
            self._check(name, getattr(self, name) in choices, f"one of {choices}")
        for name, minimum in (("draws", 1), ("at_once", 1), ("epochs", 1), ("seed", 0)):
            self._check(name, getattr(self, name) >= minimum, f"at least {minimum}")
        for name in ("holdout_share", "report_share"):
            fraction = getattr(self, name)
            self._check(name, fraction is None or 0 < fraction < 1, "between 0 and 1")
        self._check("folds", 2 <= self.folds <= MAX_FOLDS, f"from 2 to {MAX_FOLDS}")
        self._check("rate_decay", 0 < self.rate_decay <= 1, "above 0 and at most 1")
        self._check(
            "null_words", set(map(type, self.null_words)) <= {str}, "quoted text"
        )
        self._check("bins", 2 <= self.bins <= MAX_BINS, f"from 2 to {MAX_BINS}")
        self._check(
            "run_date",
            re.fullmatch("[0-9]{8}", str(self.run_date)),
            "a date as yyyymmdd",
        )
        role_counts = Counter(
            [self.id_column, self.target, *(self.numbers or ()), *self.categories]
        )
        if duplicates := [column for column, count in role_counts.items() if count > 1]:
            raise SettingsError(f"the columns {duplicates} have more than one role")
        for name in ("families", "spaces"):
            all_supported = set(getattr(self, name) or ()) <= set(FAMILIES)
            self._check(name, all_supported, f"of the families {list(FAMILIES)}")
        for family in self.spaces:
            self._check_space(family)

    @property
    def searches(self) -> bool:
        return self.mode != "simple_ml"

    @property
    def predicts(self) -> bool:
        return self.mode != "random_search"

    @property
    def dated_name(self) -> str:
        return f"{self.name}_{self.run_date}"

    @property
    def training_location(self) -> str:
        return self.training_file or self.below_home("data/train.csv")

    @property
    def test_location(self) -> str:
        return self.test_file or self.below_home("data/test.csv")

    @property
    def model_location(self) -> str:
        return self.model_folder or self.below_home(f"model/{self.dated_name}")

    @property
    def submission_location(self) -> str:
        return self.submission_file or self.below_home(
            f"submission/{self.dated_name}.csv"
        )

    @property
    def reports_location(self) -> str:
        return self.below_home(f"reports/{self.dated_name}")

    def below_home(self, path: str) -> str:
        return f"{self.home_folder.rstrip('/')}/{path}"

    def space(self, family: str) -> SearchSpace | None:
        """Return the search space configured for the model family, if any."""
        return parse_space(self.spaces[family]) if family in self.spaces else None

    def candidates(self, family: str) -> list[Candidate]:
        sampled_params = FAMILIES[family].candidates(
            self.draws, self.seed, self.space(family)
        )
        return [Candidate(family, params, self.seed) for params in sampled_params]

    def _check_space(self, family: str) -> None:
        self._check(
            "spaces", isinstance(self.spaces[family], dict), "parameters by family"
        )
        valid_names = FAMILIES[family].parameter_names
        if unknown := set(self.spaces[family]) - set(valid_names):
            raise SettingsError(
                f"{family} has the parameters {valid_names}, not {sorted(unknown)}"
            )
        try:
            for candidate in self.candidates(family):
                FAMILIES[family].params(**candidate.params)
        except (TypeError, ValueError) as exc:
            raise SettingsError(f"in the space of {family}: {exc}") from exc


@dataclass(frozen=True)
class EarlyStoppingSettings(TrainingSettings):
    """Settings for the job that trains a network with early stopping, for at most ``epochs``.

    An epoch counts as an improvement if its loss is ``stop_tolerance`` below the best so far.
    Training tolerates ``stop_patience`` consecutive epochs without improvement. If
    ``validation_share`` is set, that fraction of the training rows is evaluated after each epoch,
    and the weights with the best validation accuracy are kept.
    """

    holdout_share: float = 0.5
    epochs: int = 200
    rate_decay: float | int = 1
    stop_tolerance: float = 0.0001
    stop_patience: int = 10
    validation_share: float | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        for name in ("stop_tolerance", "stop_patience"):
            self._check(name, getattr(self, name) >= 0, "at least 0")
        fraction = self.validation_share
        self._check(
            "validation_share", fraction is None or 0 < fraction < 1, "between 0 and 1"
        )


def _parse_settings(path: str, text: str) -> dict:
    if path.endswith(".json"):
        parse = json.loads
        error_type = json.JSONDecodeError
    elif path.endswith(".toml"):
        parse = tomllib.loads
        error_type = tomllib.TOMLDecodeError
    else:
        try:
            import yaml
        except ImportError as import_error:
            raise SettingsError(
                "YAML settings need PyYAML; TOML and JSON do not"
            ) from import_error
        parse, error_type = yaml.safe_load, yaml.YAMLError
    try:
        config = parse(text)
    except error_type as exc:
        raise SettingsError(f"{path} is malformed: {exc}") from exc
    if not isinstance(config, dict):
        raise SettingsError(f"{path} must map the names of settings to their values")
    return config
