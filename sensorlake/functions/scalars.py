"""Scalar column functions.

Every function takes and returns a ``Column`` built from ``pyspark.sql.functions``
so that it stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_MAX = sys.float_info.max

# Text timestamps: 'yyyy-MM-dd HH:mm:ss' with an optional 1-9 digit fraction, no zone.
SQL_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
SQL_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
LABEL_PATTERN = "HH:mm"

INT_TEXT_SHAPE = r"^-?[0-9]+\z"
DOUBLE_TEXT_SHAPE = (
    r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?(NaN|Infinity)\z"
)
# The JSON reader renders a bare NaN or Infinity like this; text may hold the same characters.
QUOTED_SPECIAL = r'^"[+-]?(NaN|Infinity)"\z'

# Java renders doubles outside [1e-3, 1e7) in scientific form, e.g. 1.0E20.
_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a finite, non-NULL double (NaN sorts above +Infinity in Spark)."""
    c = _col(c)
    return (c >= F.lit(-DOUBLE_MAX)) & (c <= F.lit(DOUBLE_MAX))


def parse_sql_timestamp(c: Column | str) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss[.f{1,9}]' read as UTC and truncated to milliseconds.

    ISO 'T'/'Z' forms, epoch numbers, impossible dates and anything else give NULL.
    The session time zone must be UTC (see ``sensorlake.session.use_utc``).
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(SQL_TIMESTAMP_PATTERN))
    return F.when(c.rlike(SQL_TIMESTAMP_SHAPE), F.date_trunc("millisecond", parsed))


def parse_int_text(c: Column | str) -> Column:
    """Text holding an integer within INT range; fractions and other text give NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT_SHAPE), c.try_cast("int"))


def parse_double_text(c: Column | str, special: Column | None = None) -> Column:
    """Text holding a number, NaN or Infinity; anything else NULL.

    ``special`` is the value where the text is NaN or Infinity in quotes.
    """
    c = _col(c)
    number = F.when(c.rlike(DOUBLE_TEXT_SHAPE), c.try_cast("double"))
    return number if special is None else F.when(c.rlike(QUOTED_SPECIAL), special).otherwise(number)


def epoch_millis(c: Column | str) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(_col(c))


def window_label(c: Column | str) -> Column:
    """24-hour 'HH:mm' of a window start.  A label, never a grouping key: it repeats daily."""
    return F.date_format(_col(c), LABEL_PATTERN)


def format_event_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS', truncating (not rounding) to milliseconds."""
    return F.date_format(_col(c), EVENT_TIME_PATTERN)


def round_two_decimals(c: Column | str) -> Column:
    """Round to 2 decimals on the exact binary value, exact ties to even.

    2.675 is stored as 2.67499999... and gives 2.67; 0.125 is exact and gives 0.12.
    Spark's ``round`` and ``bround`` both round the decimal text instead, which
    disagrees on such values; ``format_number`` with a pattern rounds the binary value.
    """
    return F.call_function("format_number", _col(c), F.lit("0.00")).cast("double")


def clamp(c: Column | str, low: float = 0.0, high: float = 100.0) -> Column:
    """Clamp into [low, high]; NULL stays NULL (``greatest`` alone would turn it into low)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def message_key(c: Column | str) -> Column:
    """The message key: a type id as decimal text."""
    return _col(c).cast("string")


def _shortest(c: Column) -> Column:
    """A double as text with the fewest digits that read back as the same value.

    Java's own rendering has too many for some values of 16 digits and more,
    e.g. 9.999999999999999E22 for 1E23; those are tried with 15 and 16 digits.
    """
    text = c.cast("string")
    tries = []
    for decimals in (14, 15):
        shorter = F.format_string(f"%.{decimals}e", c)
        tries.append(F.when(shorter.cast("double") == c, F.regexp_replace(shorter, r"e\+?", "E")))
    digits = F.regexp_replace(text, r"E.*|[^0-9]", "")
    return F.when((F.length(digits) >= 16) & (F.abs(c) <= F.lit(DOUBLE_MAX)), F.coalesce(*tries, text)).otherwise(text)


def json_number(c: Column | str) -> Column:
    """A double as JSON text: shortest round-trip digits, always with a fraction.

    Java's rendering ('20.13', '50.0') is kept in its plain range; scientific
    forms such as '1.0E20' or '1.0E-5' are expanded to plain decimals.  NULL
    gives the JSON literal null.
    """
    s = _shortest(_col(c))
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    lead = F.regexp_extract(s, _SCIENTIFIC, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _SCIENTIFIC, 3), "0+$", "")
    exp = F.regexp_extract(s, _SCIENTIFIC, 4).cast("int")
    digits = F.concat(lead, frac)
    ndig = F.length(digits)
    int_len = exp + F.lit(1)
    large = F.when(
        ndig <= int_len,
        F.concat(sign, digits, F.repeat(F.lit("0"), int_len - ndig), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + F.lit(1)))
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    plain = F.when(s.rlike(_SCIENTIFIC), F.when(exp >= 0, large).otherwise(small)).otherwise(s)
    return F.coalesce(plain, F.lit("null"))


def json_string(c: Column | str) -> Column:
    """A string as a JSON string literal (escaped, non-ASCII kept); NULL gives null."""
    arr = F.to_json(F.array(_col(c)))
    return F.substr(arr, F.lit(2), F.length(arr) - F.lit(2))
