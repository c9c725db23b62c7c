"""Follow-up policy: every threshold the ledger rules read, in one place.

A ``Policy`` is a frozen value. Batch jobs turn its fields into literals, so
Catalyst folds them into the plan. The what-if job instead reads policies
from a table and feeds the same rules with columns, which is why the rule
functions in :mod:`leadflow.functions.classify` accept ``Column`` thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Lead time zone by property zip; any zip not listed uses DEFAULT_TIMEZONE.
ZIP_TIMEZONES: dict[str, str] = {
    "85032": "America/Phoenix",
    "89108": "America/Los_Angeles",
    "28269": "America/New_York",
    "30318": "America/New_York",
    "32801": "America/New_York",
    "43215": "America/New_York",
}
DEFAULT_TIMEZONE = "America/Chicago"


@dataclass(frozen=True)
class Policy:
    """Thresholds of the follow-up process.

    Minutes are counted from receipt (SLA, second call), from the first
    attempt (follow-up text) or from the last attempt (dead-end retry).
    ``quiet_start``/``quiet_end`` bound the *allowed* local hours for outreach;
    ``ops_start``/``ops_end`` bound operating hours on the log clock.
    """

    sla_minutes: int = 15
    sms_due_minutes: int = 20
    call2_due_minutes: int = 360
    dead_end_due_minutes: int = 5
    touches_with_sms: int = 3
    touches_without_sms: int = 2
    quiet_start: int = 8
    quiet_end: int = 21
    ops_start: int = 7
    ops_end: int = 21
    dedupe_days: int = 30
    log_timezone: str = "America/Chicago"
    connect_statuses: tuple[str, ...] = ("completed",)
    zip_timezones: dict[str, str] = field(default_factory=lambda: dict(ZIP_TIMEZONES))
    default_timezone: str = DEFAULT_TIMEZONE

    def __hash__(self) -> int:  # dict field is not hashable by default
        return hash((self.sla_minutes, self.sms_due_minutes, self.call2_due_minutes,
                     self.dead_end_due_minutes, self.touches_with_sms,
                     self.touches_without_sms, self.quiet_start, self.quiet_end,
                     self.ops_start, self.ops_end, self.dedupe_days, self.log_timezone,
                     self.connect_statuses, tuple(sorted(self.zip_timezones.items())),
                     self.default_timezone))

    def lead_zones(self) -> list[str]:
        """Every zone a lead can be in, in a stable order."""
        return sorted(set(self.zip_timezones.values()) | {self.default_timezone})


DEFAULT_POLICY = Policy()

# Scenario table columns that override Policy fields in what-if runs.
SCENARIO_FIELDS = (
    "sla_minutes", "sms_due_minutes", "call2_due_minutes", "dead_end_due_minutes",
    "touches_with_sms", "touches_without_sms", "quiet_start", "quiet_end",
    "ops_start", "ops_end", "dedupe_days", "log_timezone",
)
