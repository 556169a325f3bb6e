"""Boosted-tree hyperparameters, search spaces and candidate sampling."""

import itertools
import random
from collections.abc import Mapping, Sequence
from typing import NamedTuple

SEED = 42
N_CANDIDATES = 50

# Candidate values for each hyperparameter.
SEARCH_SPACE = {
    "n_trees": (100, 300, 500, 1000),
    "learning_rate": (0.01, 0.05, 0.1, 0.2),
    "max_depth": (3, 5, 7, 9),
    "row_fraction": (0.7, 0.8, 0.9, 1.0),
    "feature_fraction": (0.7, 0.8, 0.9, 1.0),
    "min_split_gain": (0.0, 0.1, 0.2),
}
# A few shallow trees, so an exploratory search takes minutes rather than hours.
QUICK_SEARCH_SPACE = {"n_trees": (10, 20), "learning_rate": (0.2,), "max_depth": (3, 5)}

HYPERPARAMETER_SCHEMA = (
    "n_trees int, learning_rate double, max_depth int, "
    "row_fraction double, feature_fraction double, min_split_gain double"
)


class Setting(NamedTuple):
    """Hyperparameters for squared-error boosted trees. The defaults apply to untuned models.

    ``min_split_gain`` is the minimum reduction in the sum of squared errors required for a split.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    min_split_gain: float = 0.0


DEFAULT_HYPERPARAMETERS = Setting()


def sample_hyperparameters(
    space: Mapping[str, Sequence[float]] = SEARCH_SPACE,
    n: int = N_CANDIDATES,
    seed: int = SEED,
) -> list[Setting]:
    """Randomly sample ``n`` distinct combinations from ``space``, or all if there are fewer."""
    combinations = dict.fromkeys(itertools.product(*space.values()))
    grid = [Setting(**dict(zip(space, values, strict=True))) for values in combinations]
    return random.Random(seed).sample(grid, min(n, len(grid)))
