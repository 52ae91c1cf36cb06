"""Normalisation and detection of personal data in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What counts as an e-mail address inside a text value.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"

# A phone number: 9 to 13 digits, optionally after '+', with no digit or
# letter directly before or after it.  Blanks are removed before matching.
PHONE_PATTERN = r"(^|[^0-9A-Za-z])\+?[0-9]{9,13}($|[^0-9A-Za-z])"


def normalize_email(email: Column) -> Column:
    """Trimmed, lower-cased e-mail; null stays null."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def normalize_phone(phone: Column, keep_digits: int = 9) -> Column:
    """The last ``keep_digits`` digits of a phone number, null when it has fewer."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(digits) >= keep_digits,
                  F.substring(digits, -keep_digits, keep_digits))


def email_like(value: Column) -> Column:
    return value.rlike(EMAIL_PATTERN)


def phone_like(value: Column) -> Column:
    return F.regexp_replace(value, r"\s", "").rlike(PHONE_PATTERN)
