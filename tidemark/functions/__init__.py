"""Column expressions shared by the sources, operators and reports."""

from tidemark.functions.times import (as_utc_naive, date_text, ntz, seconds_between,
                                      ts_text, whole_seconds)
from tidemark.functions.watermarks import clean_text, parse_watermark, watermark_status
from tidemark.functions.text import (EMAIL_PATTERN, email_like, normalize_email,
                                     normalize_phone, phone_like)

__all__ = [
    "as_utc_naive", "date_text", "ntz", "seconds_between", "ts_text", "whole_seconds",
    "clean_text", "parse_watermark", "watermark_status",
    "EMAIL_PATTERN", "email_like", "normalize_email", "normalize_phone", "phone_like",
]
