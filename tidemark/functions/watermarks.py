"""Reading stored watermark text.

A stored watermark is text shaped ``YYYY-MM-DD HH:MM:SS`` (a ``T`` may stand
for the space), possibly padded with blanks or a trailing newline.  Empty
text means "no watermark yet"; any other text is invalid and must never be
turned into a filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WATERMARK_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def clean_text(text: Column) -> Column:
    """Text with surrounding whitespace (blanks, tabs, newlines) removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_watermark(text: Column) -> Column:
    """The ``timestamp_ntz`` a watermark text stands for, or null when it is not shaped right."""
    cleaned = clean_text(text)
    shaped = cleaned.rlike(WATERMARK_SHAPE)

    def part(start: int, length: int) -> Column:
        return F.substring(cleaned, start, length).cast("int")

    value = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(shaped, value)


def watermark_status(text: Column) -> Column:
    """'none' for missing or blank text, 'ok' when it parses, else 'invalid'."""
    cleaned = clean_text(text)
    return (F.when(text.isNull() | (cleaned == ""), F.lit("none"))
            .when(parse_watermark(text).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("invalid")))


def parse_watermark_text(text: str | None):
    """Driver-side twin of :func:`parse_watermark` for one stored value.

    Returns ``None`` for missing or blank text and raises ``ValueError`` for
    anything not shaped like a watermark, so that bad state stops the job.
    """
    import re
    from datetime import datetime

    if text is None or text.strip() == "":
        return None
    cleaned = text.strip()
    if not re.match(WATERMARK_SHAPE, cleaned):
        raise ValueError(f"malformed watermark text {text!r}")
    return datetime.strptime(cleaned.replace("T", " "), "%Y-%m-%d %H:%M:%S")
