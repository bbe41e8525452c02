"""Configurable business rules for planning teams."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Policy:
    """Thresholds and report limits. Use the same policy for all jobs that share a warehouse.

    Attributes:
        late_after_days: Shipping delay, in whole days, above which a line is late.
        late_target_pct: Target that each market's late rate should stay below.
        tier_edge: Absolute risk score above which a line falls outside the medium tier.
        risky_score: Mean risk score above which a warning is triggered.
        warning_delay_days: Mean delay above which a warning is triggered.
        critical_delay_days: Mean delay above which the status is critical, given a risky score.
        peak_index: Seasonality index above which a month is labelled a peak.
        low_index: Seasonality index below which a month is labelled a low.
        top_products: Number of products in the product ranking.
        top_markets: Number of markets in the forecast report's regional breakdown.
        horizon_months: Forecast horizon in months.
        max_rejected_pct: Percentage of rejected records above which a CSV export is not loaded.
    """

    late_after_days: int = 3
    late_target_pct: float = 10.0
    tier_edge: float = 0.5
    risky_score: float = 0.5
    warning_delay_days: float = 3.0
    critical_delay_days: float = 5.0
    peak_index: float = 115.0
    low_index: float = 85.0
    top_products: int = 10
    top_markets: int = 15
    horizon_months: int = 6
    max_rejected_pct: float = 100.0

    def __post_init__(self) -> None:
        for field in fields(self):
            if not 0 <= getattr(self, field.name) < float("inf"):
                raise ValueError(
                    f"{field.name} must be a finite number that is not negative"
                )
        if self.low_index > self.peak_index:
            raise ValueError("low_index must not exceed peak_index")

    @classmethod
    def parse(cls, settings: list[str]) -> "Policy":
        """Build a policy by applying ``name=value`` overrides to the defaults."""
        field_types = {field.name: field.type for field in fields(cls)}
        overrides = {}
        for setting in settings:
            name, _, value = setting.partition("=")
            if name not in field_types:
                raise ValueError(
                    f"no rule is named {name}; there are {', '.join(field_types)}"
                )
            try:
                overrides[name] = field_types[name](value)
            except ValueError:
                raise ValueError(f"{name} cannot be {value!r}") from None
        return cls(**overrides)


DEFAULT_POLICY = Policy()
