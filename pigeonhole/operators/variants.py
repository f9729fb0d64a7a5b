"""Configuration for a naive Bayes model, and for families of models that are fitted together.

Validation needs many similar models: one per fold, year or hyperparameter setting. Each
:class:`ModelVariant` gets its own columns in shared aggregations, so a whole :class:`ModelFamily`
is fitted in one pass over the bags without duplicating rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

WEIGHTINGS = ("collection", "document", "none")

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class ModelVariant:
    """Configuration for one model. A term's weight in an issue is ``mass * rarity``.

    Attributes:
        trains: A SQL predicate that selects the training bags.
        tests: A SQL predicate that selects the test bags.
        smoothing: The additive smoothing weight for every label and term.
        weighting: Whether inverse frequency uses a term's total occurrences (``collection``) or the
            number of issues containing it (``document``). ``none`` uses raw counts as weights.
        weighted_scoring: Whether prediction uses the training term weighting instead of raw counts.
        mix: For itemized bags, the count multiplier for each part.
    """

    trains: str = "true"
    tests: str = "true"
    smoothing: float = 1.0
    weighting: str = "collection"
    weighted_scoring: bool = False
    mix: Mapping[str, int] | None = None

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ValueError(f"smoothing must be above 0, not {self.smoothing}")
        if self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"weighting must be one of {WEIGHTINGS}, not {self.weighting!r}"
            )

    @property
    def is_weighted(self) -> bool:
        """Whether term weighting is used instead of raw counts."""
        return self.weighting != "none"

    def mass(self, count: Numbers, bag_length: Numbers) -> Numbers:
        """Return the term frequency factor, which is local to an issue and can be pre-aggregated."""
        return count * count / bag_length if self.is_weighted else count

    def rarity(self, train_issues: Numbers | int, ctf: Numbers) -> Numbers | float:
        """Return the inverse frequency factor, which depends on the whole training set."""
        return train_issues / ctf if self.is_weighted else 1.0


DEFAULT_VARIANT = ModelVariant()


@dataclass(frozen=True)
class ModelFamily:
    """Models fitted together: one per variant for each group defined by the ``by`` columns.

    The ``by`` columns must not be null. With ``scored_apart``, each variant scores its bags
    independently of the others. This is more efficient when few variants test each bag.
    """

    variants: Sequence[ModelVariant] = (DEFAULT_VARIANT,)
    by: Sequence[str] = ()
    scored_apart: bool = False

    @property
    def indices(self) -> range:
        """The indices that identify the variants in column names and rows."""
        return range(len(self.variants))

    @property
    def weighed_as(self) -> list[int]:
        """For each variant, the index of the first one with equal weights, ignoring smoothing."""
        training_configs = [
            (variant.trains, variant.weighting, variant.mix)
            for variant in self.variants
        ]
        return [training_configs.index(config) for config in training_configs]

    @property
    def distinct_weights(self) -> list[int]:
        """The index of the first variant for each distinct set of weights."""
        return sorted(set(self.weighed_as))

    def names(self, prefix: str) -> list[str]:
        """Return one column name per variant, such as ``mass_0`` and ``mass_1``."""
        return [f"{prefix}_{index}" for index in self.indices]


SINGLE_MODEL_FAMILY = ModelFamily()
