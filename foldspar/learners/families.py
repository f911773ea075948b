"""Classifier families available for hyperparameter search, with their default search spaces."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import partial
from typing import Any

from foldspar.learners import (
    adaboost,
    bayes,
    boosting,
    forest,
    linear,
    perceptron,
    spaces,
    voting,
)
from foldspar.learners.examples import Learner


@dataclass(frozen=True)
class ModelFamily:
    """A learner with its ``params`` dataclass and search space; ``exhaustive`` uses grid search."""

    learner: Learner
    params: type
    space: spaces.SearchSpace
    exhaustive: bool = False

    @property
    def parameter_names(self) -> list[str]:
        return [field.name for field in fields(self.params)]

    def candidates(
        self, num_samples: int, seed: int, space: spaces.SearchSpace | None = None
    ) -> list[dict]:
        space = self.space if space is None else space
        return (
            spaces.build_param_grid(space)
            if self.exhaustive
            else spaces.draw(space, num_samples, seed)
        )

    def idle_parameters(self, candidate: Mapping[str, Any]) -> dict[str, str]:
        """Return the candidate's parameters that have no effect, each mapped to the reason."""
        params = self.params(**candidate)
        unused = params.idle() if isinstance(params, boosting.BoostingParams) else {}
        return {name: reason for name, reason in unused.items() if name in candidate}


def _make_booster_family(
    params_cls: type[boosting.BoostingParams], space: spaces.SearchSpace
) -> ModelFamily:
    return ModelFamily(
        partial(boosting.fit_boosted_trees, params_cls), params_cls, space
    )


_FOREST_SPACE = {
    "trees": range(5, 300),
    "features_per_split": range(3, 20),
    "min_split_rows": range(3, 100),
    "depth": range(4, 30),
}

FAMILIES = {
    "forest": ModelFamily(forest.fit_forests, forest.ForestParams, _FOREST_SPACE),
    "boosting": _make_booster_family(
        boosting.ResidualParams,
        {
            "trees": range(5, 300),
            "min_leaf_rows": range(5, 30),
            "depth": range(5, 10),
            "learning_rate": [0.05, 0.001],
        },
    ),
    "svm": ModelFamily(
        linear.fit_svms, linear.SvmParams, {"C": [1], "gamma": [0.001]}, exhaustive=True
    ),
    "voting": ModelFamily(
        voting.fit_votes,
        voting.VotingParams,
        {"C": range(1, 300), **_FOREST_SPACE, "depth": range(3, 100)},
    ),
    "mlp": ModelFamily(
        perceptron.fit_perceptrons,
        perceptron.PerceptronParams,
        {
            "activation": ["identity", "logistic", "tanh", "relu"],
            "hidden_layers": ["5,2", "10,5", "10,20,5", "5,10,10,5"],
            "alpha": [0.00001, 0.0001, 0.001],
            "solver": ["lbfgs", "sgd", "adam"],
        },
        exhaustive=True,
    ),
    "adaboost": ModelFamily(
        adaboost.fit_adaboost,
        adaboost.AdaBoostParams,
        {"variant": adaboost.VARIANTS, "rounds": range(5, 300)},
    ),
    "levelwise": _make_booster_family(
        boosting.LevelwiseParams, {"learning_rate": [0.02], "min_child_weight": [3, 10]}
    ),
    "symmetric": _make_booster_family(
        boosting.SymmetricParams,
        {
            "depth": range(2, 10),
            "bagging_temperature": [0.01, 0.1, 1.0, 10.0, 100.0],
            "split_noise": range(100),
            "learning_rate": [0.02, 0.05],
            "column_share": [0.05, 0.3],
        },
    ),
    "leafwise": _make_booster_family(
        boosting.LeafwiseParams,
        {
            "depth": range(3, 10),
            "leaves": range(2, 16),
            "learning_rate": [0.02, 0.05, 0.1, 0.3],
            "column_share": [0.05, 0.3],
        },
    ),
    "logistic": ModelFamily(linear.fit_logistic, linear.LogisticParams, {"C": [1]}),
    "bayes": ModelFamily(bayes.fit_bayes, bayes.BayesParams, {}),
}

# Standard family groups. Their combined order also sets the tie-breaking priority.
CLASSIC_FAMILIES = ("forest", "boosting", "svm", "voting", "mlp", "adaboost")
BOOSTER_FAMILIES = ("levelwise", "symmetric", "leafwise")
