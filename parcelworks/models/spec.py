"""Model specifications: family, features and hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from parcelworks.operators.polynomial import Monomial, generate_monomials

_HYPERPARAMETERS_BY_FAMILY = {
    "lasso": ("alpha",),
    "polynomial": ("degree",),
    "tweedie": ("power", "alpha"),
}


@dataclass(frozen=True)
class ModelSpec:
    """A model family with its features and hyperparameters; build one with the class methods.

    Every family fits an unpenalised intercept and uses the features without standardising them.
    If the solution is not unique, the one with the smallest sum of squared weights is chosen.
    """

    family: str
    features: tuple[str, ...] = ()
    degree: int = 1
    alpha: float = 0.0
    power: float = 0.0

    def __post_init__(self) -> None:
        if self.degree < 1:
            raise ValueError(f"The degree must be at least 1, got {self.degree}")
        if self.alpha < 0:
            raise ValueError(f"The penalty cannot be negative, got {self.alpha}")
        if self.power != 0 and self.power < 1:
            raise ValueError(
                f"The Tweedie power must be 0 or at least 1, got {self.power}"
            )

    @classmethod
    def baseline(cls) -> ModelSpec:
        """Specify a baseline that always predicts the training mean."""
        return cls("baseline")

    @classmethod
    def linear(cls, features: Sequence[str]) -> ModelSpec:
        """Specify an ordinary least-squares model."""
        return cls("linear", tuple(features))

    @classmethod
    def polynomial(cls, features: Sequence[str], degree: int) -> ModelSpec:
        """Specify a least-squares model on all monomials up to ``degree``."""
        return cls("polynomial", tuple(features), degree=degree)

    @classmethod
    def lasso(cls, features: Sequence[str], alpha: float) -> ModelSpec:
        """Specify a lasso model that minimises ``MSE / 2 + alpha * sum(|w|)``."""
        return cls("lasso", tuple(features), alpha=float(alpha))

    @classmethod
    def tweedie(cls, features: Sequence[str], power: float, alpha: float) -> ModelSpec:
        """Specify a model that minimises half the mean Tweedie deviance plus ``alpha * sum(w^2) / 2``.

        Power 0 is ridge regression. Other powers use a log link.
        """
        return cls("tweedie", tuple(features), alpha=float(alpha), power=float(power))

    @property
    def log_link(self) -> bool:
        """Whether the model predicts the exponential of its linear predictor."""
        return self.power > 0

    @property
    def settings(self) -> str | None:
        """The family's hyperparameters as a string such as ``power=1.75,alpha=4``, or None if it has none."""
        names = _HYPERPARAMETERS_BY_FAMILY.get(self.family, ())
        return ",".join(f"{name}={getattr(self, name):.15g}" for name in names) or None

    @property
    def terms(self) -> list[Monomial]:
        """The model's non-constant monomials, each with its features in alphabetical order."""
        return [
            tuple(sorted(term))
            for term in generate_monomials(self.features, self.degree)
            if term
        ]
