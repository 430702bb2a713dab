"""Business rules and model settings, with the retail chain's standard values as defaults."""

from dataclasses import dataclass
from decimal import Decimal

HORIZON_DAYS = 14
VELOCITY_DAYS = 30


@dataclass(frozen=True)
class AnomalyRule:
    """Thresholds that flag demand above ``high`` or below ``low`` times the mean of the preceding ``rows`` rows.

    The ratios are decimals so that a value exactly on a threshold is never flagged.
    """

    rows: int = 14
    high: Decimal = Decimal("2")
    low: Decimal = Decimal("0.4")

    def __post_init__(self):
        if self.rows < 1 or self.low > self.high:
            raise ValueError(f"need at least one row and low <= high: {self}")


@dataclass(frozen=True)
class ReorderPolicy:
    """Order sizing policy that covers the supplier's ``lead_days`` plus ``safety_days`` of average demand."""

    lead_days: int = 5
    safety_days: int = 3

    def __post_init__(self):
        if self.lead_days < 1 or self.safety_days < 0:
            raise ValueError(
                f"need at least one lead day and no negative safety days: {self}"
            )


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for per-series boosted trees. Training is deterministic, so no seed is needed."""

    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.05
    min_leaf_rows: int = 1

    def __post_init__(self):
        if (
            min(self.trees, self.depth, self.min_leaf_rows) < 1
            or not 0 < self.learning_rate <= 1
        ):
            raise ValueError(f"need positive sizes and a learning rate up to 1: {self}")


@dataclass(frozen=True)
class ForecastSettings:
    """Per-series model settings: forecast horizon, holdout size, minimum history and hyperparameters."""

    horizon_days: int = HORIZON_DAYS
    holdout_rows: int = 14
    min_complete_rows: int = 60
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self):
        if self.horizon_days < 1 or not 0 < self.holdout_rows < self.min_complete_rows:
            raise ValueError(
                f"need a horizon, and a holdout that leaves rows to train on: {self}"
            )
