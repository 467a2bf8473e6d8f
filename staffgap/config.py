"""Business constants of the staffing report, gathered in one frozen config.

The defaults reproduce the rules the HR team applies today; every job takes a
``StaffingRules`` so that a deployment can change a threshold without editing
operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Spanish month names as they appear in budget sheet names, January first.
# September is spelled SEPTIEMBRE only; SETIEMBRE does not count as a month.
MONTH_NAMES = (
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
)

# Brand and generic prefixes stripped from store names before matching, in the
# order they are tried; each is removed at most once.
STORE_PREFIXES = ("OKM ", "OXXO ", "TIENDA ", "LOCAL ")

# Prefixes stripped from the budget's master name to build the display name.
DISPLAY_PREFIXES = ("OKM ", "OXXO ")

# The snapshot date the sample exports were produced for.
DEFAULT_AS_OF = dt.date(2026, 2, 5)


@dataclass(frozen=True)
class StaffingRules:
    """Parameters of the daily FTE report.

    ``latest_dates_only`` reduces hire and termination records to each
    person's latest date before joining, so repeated records stop multiplying
    summed FTE. ``drop_blank_ids`` removes blank person IDs from the
    person-keyed lookups, so blank-ID roster rows stop joining each other.
    """

    as_of: dt.date = DEFAULT_AS_OF
    store_prefixes: tuple[str, ...] = STORE_PREFIXES
    display_prefixes: tuple[str, ...] = DISPLAY_PREFIXES
    month_names: tuple[str, ...] = MONTH_NAMES
    code_pattern: str = r"^[A-Z0-9]{4,6}$"
    store_code_pattern: str = r"^50[A-Z0-9]{3}$"
    budget_fte_range: tuple[float, float] = (0.0, 500.0)
    title_fte_range: tuple[float, float] = (0.0, 1.2)
    medical_token: str = "LICEN"
    vacation_token: str = "VAC"
    max_leave_days: int = 15
    week_hours: int = 44
    default_nominal_fte: float = 1.0
    composition_labels: tuple[str, ...] = ("FTE AUTORIZADO", "CARGO")
    latest_dates_only: bool = False
    drop_blank_ids: bool = False
    top_unmapped: int = 20
    top_values: int = 15
    sample_mappings: int = 25

    def with_(self, **changes) -> "StaffingRules":
        """Copy with some fields changed."""
        return replace(self, **changes)
