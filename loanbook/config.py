"""Run parameters shared by every job.

All thresholds a run may override live in one frozen dataclass so that a
job's result depends only on its inputs and this object, never on the wall
clock: `as_of`, `run_ts` and `run_id` are explicit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc

DEFAULT_AS_OF = dt.date(2025, 4, 30)
DEFAULT_RUN_TS = dt.datetime(2025, 4, 30, 0, 0, 0, tzinfo=UTC)
DEFAULT_RUN_ID = "manual"


@dataclass(frozen=True)
class RiskConfig:
    """Portfolio risk parameters.

    dpd_30/60/90 and charge_off are the inclusive upper bounds of the
    1-30, 31-60, 61-90 and 91-180 days-past-due buckets; anything above
    `charge_off` is a charge-off. Labels stay fixed when bounds move.
    """

    dpd_30: int = 30
    dpd_60: int = 60
    dpd_90: int = 90
    charge_off: int = 180
    reporting_lookback_days: int = 90
    thin_file_days: int = 90
    loss_given_charge_off: str = "0.85"
    high_nsf_threshold: int = 2
    trailing_nsf_rows: int = 3
    restatement_months: int = 3
    late_data_buffer_days: int = 3
    vintage_max_mob: int = 24
    portfolio_dashboard_since: dt.date = dt.date(2024, 1, 1)
    trend_dashboard_since: dt.date = dt.date(2023, 1, 1)
    trend_periods: int = 12
    province_red_pct: float = 30.0
    province_amber_pct: float = 22.0
    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime = field(default=DEFAULT_RUN_TS)
    run_id: str = DEFAULT_RUN_ID

    def __post_init__(self) -> None:
        bounds = (0, self.dpd_30, self.dpd_60, self.dpd_90, self.charge_off)
        if any(lo >= hi for lo, hi in zip(bounds, bounds[1:])):
            raise ValueError(
                "days-past-due thresholds must strictly increase: "
                f"{self.dpd_30}, {self.dpd_60}, {self.dpd_90}, {self.charge_off}"
            )

    def with_thresholds(self, t30: int, t60: int, t90: int, tco: int) -> "RiskConfig":
        return replace(self, dpd_30=t30, dpd_60=t60, dpd_90=t90, charge_off=tco)

    def lookback(self, days: int | None) -> int:
        """The look-back in days; None or 0 falls back to the configured one."""
        return days if days else self.reporting_lookback_days
