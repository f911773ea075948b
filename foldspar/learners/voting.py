"""Soft-voting ensemble of logistic regression, a random forest and Gaussian naive Bayes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

import numpy as np

from foldspar.learners.bayes import BayesParams, fit_bayes
from foldspar.learners.examples import Examples, FitSpec, Model
from foldspar.learners.forest import ForestParams, fit_forests
from foldspar.learners.linear import LogisticParams, fit_logistic
from foldspar.session import run_concurrently

MEMBERS = {
    "logistic": (fit_logistic, LogisticParams),
    "forest": (fit_forests, ForestParams),
    "bayes": (fit_bayes, BayesParams),
}


@dataclass(frozen=True)
class VotingParams(LogisticParams, ForestParams):
    """Combined hyperparameters of the ensemble members."""

    def __post_init__(self) -> None:
        LogisticParams.__post_init__(self)
        ForestParams.__post_init__(self)


@dataclass(frozen=True)
class SoftVote(Model):
    members: tuple[Model, ...]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.mean([member.probability(x) for member in self.members], axis=0)


def fit_votes(examples: Examples, fits: Sequence[FitSpec]) -> list[SoftVote]:
    def fit_member(name: str) -> list[Model]:
        learner, params_cls = MEMBERS[name]
        param_names = {field.name for field in fields(params_cls)}
        member_params = [
            {key: fit.params[key] for key in param_names & set(fit.params)}
            for fit in fits
        ]
        return learner(
            examples, [replace(fit, params=p) for fit, p in zip(fits, member_params)]
        )

    members = run_concurrently(examples.frame.sparkSession, fit_member, MEMBERS)
    return [SoftVote(models) for models in zip(*members)]


def get_ensemble_members(model: Model) -> tuple[Model, ...]:
    """Return the fitted members; a model trained on a single class is repeated for all three."""
    return model.members if isinstance(model, SoftVote) else (model,) * len(MEMBERS)
