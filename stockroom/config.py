"""Parameters that the jobs share, with the defaults of the retail year 2016."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    """Business parameters.  Every job reads them from here, never from literals."""

    # Reporting year covered by the daily snapshot.
    period_start: dt.date = dt.date(2016, 1, 1)
    period_end: dt.date = dt.date(2016, 12, 31)
    # The dashboard slice: December plus a seven-day warm-up for rolling measures.
    recent_start: dt.date = dt.date(2016, 12, 1)
    recent_end: dt.date = dt.date(2016, 12, 31)
    lookback_days: int = 7
    # ABC bands on cumulative revenue share, XYZ bands on the coefficient of variation.
    abc_a: str = "0.70"
    abc_b: str = "0.90"
    xyz_x: float = 0.5
    xyz_y: float = 1.0
    # Lead time: brands averaging above max_lead_days are dropped, graded brands
    # without data get default_lead_days.
    max_lead_days: int = 180
    default_lead_days: int = 7
    # Replenishment: service factor and the cover thresholds of the stock status.
    service_z: float = 1.65
    demand_days: int = 7
    healthy_days: int = 30
    slow_days: int = 90
    late_lead_days: int = 14
    months: tuple[int, ...] = field(default=tuple(range(1, 13)))

    @property
    def warmup_start(self) -> dt.date:
        return self.recent_start - dt.timedelta(days=self.lookback_days)


DEFAULTS = Settings()
