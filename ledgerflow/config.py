"""Business settings of the warehouse.

Every operator receives its parameters explicitly; the datasets read them from
one frozen ``Settings`` object so that a refresh is reproducible from its
arguments alone (no operator reads the wall clock).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Open end and back-dated start of a validity interval.
FUTURE_PROOF = dt.datetime(9999, 12, 31)
PAST_PROOF = dt.datetime(1900, 1, 1)

# Transaction types and statuses used by the sales scope.
OPPORTUNITY = "Opportunity"
INVOICE = "Invoice"
SALES_ORDER = "Sales Order"
JOURNAL_ENTRY = "Journal Entry"


@dataclass(frozen=True)
class Settings:
    """Parameters of one warehouse refresh.

    ``run_at`` is the refresh clock (wall time, no zone); it stamps loaded
    rows, decides which extracts are visible and anchors the fiscal flags.
    """

    run_at: dt.datetime = dt.datetime(2024, 6, 17, 6, 30)
    # Second reporting currency; the first is always USD.
    dynamic_currency: str = "EUR"
    base_currency: str = "USD"
    # Transaction types frozen in the monthly history.
    snapshot_types: tuple[str, ...] = (OPPORTUNITY, INVOICE, SALES_ORDER)
    # Types and first calendar year kept in the all-transactions fact.
    fact_types: tuple[str, ...] = (OPPORTUNITY, INVOICE, SALES_ORDER, JOURNAL_ENTRY)
    fact_from_year: int = 2023
    # Types of the sales dataset, and the open statuses per forecast type.
    sales_types: tuple[str, ...] = (OPPORTUNITY, INVOICE, SALES_ORDER)
    open_statuses: dict = field(
        default_factory=lambda: {
            OPPORTUNITY: ("Under Discussion", "Ongoing"),
            SALES_ORDER: ("Under Discussion", "Ongoing"),
        }
    )
    closed_statuses: dict = field(
        default_factory=lambda: {
            OPPORTUNITY: ("Closed - Won", "Closed - Lost"),
            SALES_ORDER: ("Closed - Won", "Closed - Lost"),
        }
    )
    # Types whose calculation date is the expected delivery date.
    forecast_types: tuple[str, ...] = (OPPORTUNITY, SALES_ORDER)
    # Calendar: first day, years after the run date, first month of the fiscal year.
    calendar_start: dt.date = dt.date(2020, 1, 1)
    calendar_years_ahead: int = 5
    fiscal_start_month: int = 2
    # Budget version compared with the landing.
    budget_version: str = "V2"
    # The refresh schedule: weekly, after the Monday 06:00 extracts.
    schedule_start: dt.datetime = dt.datetime(2023, 1, 2, 6, 30)
    schedule_every: dt.timedelta = dt.timedelta(days=7)
    # Transaction ids per partition of the current fact; a refresh rewrites
    # only the partitions holding changed transactions.
    fact_ids_per_range: int = 250_000
    # Month ends covered by the published FX lookup.
    fx_first_month: dt.date = dt.date(2021, 1, 31)
    fx_last_month: dt.date = dt.date(2025, 12, 31)

    def with_run(self, run_at: dt.datetime) -> "Settings":
        """Same settings at another refresh time."""
        from dataclasses import replace

        return replace(self, run_at=run_at)

    @property
    def run_date(self) -> dt.date:
        return self.run_at.date()

    def scheduled_runs(self, until: dt.datetime | None = None) -> list[dt.datetime]:
        """Run times of the schedule from its start to ``until`` (default: the run), inclusive."""
        end = until or self.run_at
        runs, t = [], self.schedule_start
        while t <= end:
            runs.append(t)
            t = t + self.schedule_every
        return runs
