"""Attempt-level expressions: what one call or text was and what it should trigger."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Per-attempt step labels: channel, then result.
STEP_RESULTS = (
    ("completed", "connected"),
    ("no_answer", "no answer"),
    ("voicemail", "voicemail"),
    ("delivered", "delivered"),
)
STEP_FALLBACK = "failed (landline)"
NO_ATTEMPT_JOURNEY = "no attempt logged"
JOURNEY_SEPARATOR = " > "

# What an attempt meant, and what it should have triggered.
MEANING_CONTACT = ("Contact made", "Stop outreach, hand to agent match, write status back")
MEANING_FAILED = ("Not a touch at all (carrier failure)", "Switch to a call now, never retry SMS")
MEANING_TOUCH = ("Touch, no contact", "Continue cadence")

TERMINAL_SMS_PREFIX = "failed_err30006"


def is_failed(status: Column) -> Column:
    """Carrier failure: the status starts with ``failed`` (case-sensitive)."""
    return status.startswith("failed")


def is_connect(status: Column, connect_statuses=("completed",)) -> Column:
    return status.isin(list(connect_statuses))


def is_terminal_sms_error(status: Column) -> Column:
    return status.startswith(TERMINAL_SMS_PREFIX)


def step_label(channel: Column, status: Column) -> Column:
    """``call:no answer``, ``text:delivered`` ... one label per attempt."""
    result = F.lit(STEP_FALLBACK)
    for value, text in reversed(STEP_RESULTS):
        result = F.when(status == value, F.lit(text)).otherwise(result)
    kind = F.when(channel == "call", F.lit("call")).otherwise(F.lit("text"))
    return F.concat(kind, F.lit(":"), F.coalesce(result, F.lit(STEP_FALLBACK)))


def what_it_meant(status: Column) -> Column:
    return (F.when(status == "completed", F.lit(MEANING_CONTACT[0]))
            .when(is_failed(status), F.lit(MEANING_FAILED[0]))
            .otherwise(F.lit(MEANING_TOUCH[0])))


def should_have_triggered(status: Column) -> Column:
    return (F.when(status == "completed", F.lit(MEANING_CONTACT[1]))
            .when(is_failed(status), F.lit(MEANING_FAILED[1]))
            .otherwise(F.lit(MEANING_TOUCH[1])))


def hour_bit(hour: Column) -> Column:
    """``1 << hour``: one bit per clock hour, for OR-ing hours into a mask."""
    return F.call_function("shiftleft", F.lit(1), hour)


def allowed_hours_mask(start, end) -> Column:
    """Bit mask of the hours ``start <= h < end`` (literals or columns)."""
    s = start if isinstance(start, Column) else F.lit(start)
    e = end if isinstance(end, Column) else F.lit(end)
    return F.greatest(hour_bit(e) - hour_bit(s), F.lit(0))


def outside_hours(mask: Column, start, end) -> Column:
    """True when any hour in ``mask`` lies outside ``start <= h < end``."""
    return (mask.bitwiseAND(F.bitwise_not(allowed_hours_mask(start, end)))) != 0
