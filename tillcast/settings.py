"""Job configuration and the retailer's default values."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from types import MappingProxyType


@dataclass(frozen=True, order=True)
class DateRange:
    """A date range, inclusive of both endpoints."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range ends ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def before(cls, cutoff: date) -> DateRange:
        """Return the range of all dates strictly before ``cutoff``."""
        return cls(date.min, cutoff - timedelta(days=1))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def dates(self) -> list[date]:
        """Return every date in the range in ascending order."""
        return [self.first + timedelta(days=offset) for offset in range(len(self))]


# Reference date for ``days_since_start``, shared by history and requests.
HISTORY_START = date(2021, 1, 1)
# Backtests and price searches train on data before this week and are evaluated on it.
HOLDOUT = DateRange(date(2023, 1, 1), date(2023, 1, 8))
# Training window for the linear baseline forecast.
BASELINE_WEEK = DateRange(date(2023, 12, 25), date(2024, 1, 1))
BASELINE_KEYS = ("store_id", "subgroup")
EFFECT_KEYS = ("store_id", "sku")
ALL_DAYS = DateRange(date.min, date.max)
# Discontinued subgroups: the boosted model forecasts 0, while the baseline scores them using a proxy subgroup.
ZERO_SUBGROUPS = ("Basketball",)
PROXY_SUBGROUPS = MappingProxyType({"Basketball": "Baseball"})
# IQR multipliers for outlier fences: the standard value, and a wider one for filtering training data.
LINE_IQR_MULTIPLIER = 1.5
TRAINING_IQR_MULTIPLIER = 3.5

GRAINS = ("quantity", "daily")
PRICE_SOURCES = ("calendar", "weekday", "curve")


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the gradient-boosted trees, with early stopping on validation error.

    By default the first tree has full weight and training stops at the first iteration without improvement, which needs
    few trees. With ``patience`` set, shrinkage applies to every tree and training stops after that many consecutive
    iterations without a new best validation error.
    """

    max_trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.05
    min_leaf_rows: int = 15
    validation_fraction: float = 0.2
    max_bins: int = 255
    seed: int = 42
    patience: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= 12:
            raise ValueError("max_depth must be from 1 to 12")
        if not 0 <= self.validation_fraction <= 0.5:
            raise ValueError("validation_fraction must be from 0 to 0.5")
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be above 0 and at most 1")
        if not 2 <= self.max_bins <= 255:
            raise ValueError("max_bins must be from 2 to 255")
        if (
            min(
                self.max_trees,
                self.min_leaf_rows,
                1 if self.patience is None else self.patience,
            )
            < 1
        ):
            raise ValueError("max_trees, min_leaf_rows and patience must be positive")

    @property
    def digest(self) -> str:
        """A short hash that identifies these settings."""
        return hashlib.sha256(self.to_json().encode()).hexdigest()[:16]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> BoostingSettings:
        return cls(**json.loads(text))


@dataclass(frozen=True)
class ForecastSettings:
    """Training and segmentation settings for the revenue forecast.

    A *segment* is a subgroup, or a subgroup and region if ``by_region`` is set. Each has its own price
    curve, imputation means and model, unless ``pooled`` shares one model across all segments. ``grain``
    sets the training granularity: one row per store-day and line quantity, or one per store-day.
    ``price_source`` selects how a request's unknown price is estimated. ``max_subgroups`` and
    ``max_regions`` limit a trial run to the first N, sorted by name.
    """

    by_region: bool = False
    pooled: bool = False
    grain: str = "quantity"
    price_source: str = "calendar"
    fence_multiplier: float = TRAINING_IQR_MULTIPLIER
    zero_subgroups: tuple[str, ...] = ZERO_SUBGROUPS
    max_subgroups: int | None = None
    max_regions: int | None = None
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}")
        if self.price_source not in PRICE_SOURCES:
            raise ValueError(f"price_source must be one of {PRICE_SOURCES}")

    @property
    def segment(self) -> list[str]:
        """The key columns that identify a segment."""
        return ["subgroup", "region"] if self.by_region else ["subgroup"]

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> ForecastSettings:
        values = json.loads(text)
        values["zero_subgroups"] = tuple(values["zero_subgroups"])
        values["boosting"] = BoostingSettings(**values["boosting"])
        return cls(**values)


@dataclass(frozen=True)
class PricingSettings:
    """Constraints and grid resolution for the price search.

    A price may move by up to ``deviations`` standard deviations of its residual from the seasonal curve,
    must be at least ``min_markup`` times the cost, and must stay between ``min_change`` and
    ``max_change`` times the current price. If ``reprice`` is false, units are computed at the current
    price regardless of the offset. If ``move_ratios`` is true, the model's two price ratio features are
    also recomputed from the new price.
    """

    steps: int = 41
    deviations: float = 2.0
    min_markup: float = 1.1
    min_change: float = 0.8
    max_change: float = 1.3
    reprice: bool = True
    move_ratios: bool = False
    top: int = 12

    def __post_init__(self) -> None:
        if self.steps < 2:
            raise ValueError("steps must be at least 2, to include both bounds")
