"""Report parameters.

Every report reads its dates and rates from here instead of the wall clock,
so a rerun over the same tables gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

D = dt.date


@dataclass(frozen=True)
class Settings:
    # Reporting period used by period reports (inclusive bounds).
    start: D = D(2026, 1, 1)
    end: D = D(2026, 12, 31)
    # "Today" for ageing, lifecycles and cash projections.
    as_of: D = D(2026, 7, 1)
    # Fixed earlier date from which unpaid invoices still count as open credit.
    recent: D = D(2025, 1, 1)
    # Cut-off for overdue receivables.
    cutoff: D = D(2026, 7, 1)
    # Starting cash for calendars and runway.
    opening_balance: float = 0.0
    # Cash projection horizon in days.
    horizon_days: int = 180
    # Default fee rate (percent) and default payment terms (days).
    default_fee_rate: float = 20.0
    default_terms_days: int = 60
    # Cost model constants.
    cost_multiplier: float = 3.0
    positions_per_consultant: float = 6.0
    default_salary: float = 20000.0
    missing_recruiter_salary: float = 15000.0
    fee_cost_share: float = 0.30
    excluded_words: tuple[str, ...] = field(default_factory=tuple)


DEFAULT = Settings()
