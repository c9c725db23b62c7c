"""Contact-level expressions: normalized phone, reachability, lead time zone, phone format."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from leadflow.policy import DEFAULT_POLICY, Policy

# A valid North American number: ten digits, area code and exchange starting 2-9.
NANP_PATTERN = r"^[2-9][0-9]{2}[2-9][0-9]{6}\z"

# Phone layouts as partners write them, matched on the whole text.
PHONE_FORMATS = (
    ("digits only", r"^[0-9]{10}\z"),
    ("E.164", r"^\+1[0-9]{10}\z"),
    ("dashed", r"^[0-9]{3}-[0-9]{3}-[0-9]{4}\z"),
    ("dotted", r"^[0-9]{3}\.[0-9]{3}\.[0-9]{4}\z"),
    ("parenthesized", r"^\([0-9]{3}\) [0-9]{3}-[0-9]{4}\z"),
)


def phone_digits(phone: Column) -> Column:
    """The last ten digits of ``phone`` (all of them if fewer)."""
    return F.right(F.regexp_replace(phone, r"[^0-9]", ""), F.lit(10))


def normalize_phone(phone: Column) -> Column:
    """``+1`` and the last ten digits; never rejects, so junk becomes ``+1``."""
    return F.concat(F.lit("+1"), phone_digits(phone))


def valid_phone(phone: Column) -> Column:
    return phone_digits(phone).rlike(NANP_PATTERN)


def unusable_contact(email: Column, phone: Column) -> Column:
    """No email at all (an empty one is usable) or not a dialable number."""
    return email.isNull() | ~valid_phone(phone)


def lead_timezone(zip_code: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Time zone of the lead's property, from the zip; unknown zips use the default."""
    default = F.lit(policy.default_timezone)
    if not policy.zip_timezones:
        return default
    zones = F.create_map(*(F.lit(x) for pair in sorted(policy.zip_timezones.items()) for x in pair))
    return F.coalesce(F.try_element_at(zones, zip_code), default)


def phone_format(phone: Column) -> Column:
    expr = F.lit("other")
    for name, pattern in reversed(PHONE_FORMATS):
        expr = F.when(phone.rlike(pattern), F.lit(name)).otherwise(expr)
    return F.when(phone.isNull(), F.lit("other")).otherwise(expr)


def lead_number(lead_id: Column) -> Column:
    """The number of an ``L-<digits>`` id, of any length, as a struct that sorts like it, else NULL.

    ``low`` holds the last 15 digits, ``high`` those before them.
    """
    digits = F.regexp_replace(F.substr(lead_id, F.lit(3)), "^0+", "")
    high = F.substring(digits, F.lit(1), F.greatest(F.length(digits) - 15, F.lit(0)))
    low = F.coalesce(F.right(digits, F.lit(15)).try_cast("bigint"), F.lit(0))
    return F.when(lead_id.rlike(r"^L-[0-9]+\z"),
                  F.struct(F.length(high).alias("places"), high.alias("high"), low.alias("low")))


def clean_email(email: Column) -> Column:
    """Trimmed, lower-cased email; NULL when missing or empty."""
    e = F.lower(F.trim(email))
    return F.when(e != "", e)
