"""Strict, null-safe parsing of the raw text fields of a trip line.

Every expression here is a native Catalyst expression, so parsing stays inside
whole-stage code generation.  Anything unreadable becomes NULL instead of failing
the task, which matters under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a text field.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The usual time layout and the pattern that a text in it matches: two-digit fields only.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _padded(pattern: str) -> str:
    # The same pattern with white space allowed around it.
    return r"^\s*" + pattern[1:-1] + r"\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_decimal(c: Column | str) -> Column:
    """Text to DOUBLE; junk, empty text, NaN, infinity and comma decimals give NULL.

    The pattern admits only plain decimals, so the cast (which trims white space
    itself) never sees the special words or suffixes the JVM would accept.
    """
    text = _col(c)
    return F.when(text.rlike(_padded(DECIMAL_PATTERN)), text.try_cast("double"))


def time_pattern(time_format: str) -> str:
    """The regular expression of texts in ``time_format``, whose fields have exactly as many digits as letters.

    Formats consist of the fields ``yyyy MM dd HH mm ss``, fractions ``S...``, quoted text and
    punctuation.  Others raise ``ValueError``, as does one without a full date.
    """
    parts = re.findall(r"'((?:[^']|'')*)'|(([A-Za-z])\3*)|([^A-Za-z'])|(.)", time_format, re.DOTALL)
    fields = [field for _, field, _, _, _ in parts if field]
    known = {"yyyy", "MM", "dd", "HH", "mm", "ss"}
    if any(stray for *_, stray in parts) or not all(f in known or set(f) == {"S"} for f in fields):
        raise ValueError(f"a time format is made of yyyy MM dd HH mm ss S, quoted text and punctuation, got {time_format!r}")
    if not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"a time format needs yyyy, MM and dd, got {time_format!r}")
    return "^" + "".join(
        f"[0-9]{{{len(field)}}}" if field else re.escape(quoted.replace("''", "'") or mark or "'")
        for quoted, field, _, mark, _ in parts
    ) + "$"


def parse_utc_timestamp(c: Column | str, time_format: str = TIME_FORMAT) -> Column:
    """Text in ``time_format`` (see :func:`time_pattern`) to a TIMESTAMP, read in UTC.

    The layout is checked first; the text is then parsed with an explicit ``+0000``
    offset, so the result does not depend on the session time zone.  Impossible
    dates (``2015-02-30``) and hour 24 give NULL.
    """
    text = _col(c)
    pattern = TIMESTAMP_PATTERN if time_format == TIME_FORMAT else time_pattern(time_format)
    stamped = F.concat(strip_text(text), F.lit("+0000"))
    return F.when(text.rlike(_padded(pattern)), F.try_to_timestamp(stamped, F.lit(time_format + "Z")))
