"""Scalar coercion of raw text into declared field types.

Sources hand numbers, flags and dates over as text. The coercions below are
strict: a value either converts exactly as described or yields null, and the
caller compares with the raw value to tell "null because absent" from
"null because invalid".

* Numbers: blanks trimmed, then a finite decimal or exponent number (no
  thousands separators, words or empty text). INTEGER truncates toward zero
  and must fit 32 bits; FLOAT rounds to 32 bits.
* BOOLEAN: exactly ``true`` or ``false``.
* DATE: exactly ``yyyy-MM-dd HH:mm:ss``, else ``yyyy-MM-dd`` (midnight), else
  a text of digits read as epoch milliseconds; UTC, years 1 to 9999, real
  calendar days. The result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave.spec import FieldType

# Leading or trailing white space of any kind (Unicode aware).
_BLANKS = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"
# A decimal or exponent number in plain ASCII notation.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same number with any leading or trailing blanks; group 1 is the number.
_PADDED_NUMBER = r"(?U)^[\s\p{Z}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\p{Z}]*$"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DIGITS = r"^[0-9]+\z"
# Last millisecond of year 9999, the largest accepted epoch value.
_MAX_EPOCH_MS = 253402300799999
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_FLOAT_MAX = 3.4028234663852886e38


def trim_blanks(text: Column) -> Column:
    return F.regexp_replace(text, _BLANKS, "")


def _number(text: Column) -> Column:
    """The value of a strict number text as a finite double, else null.

    One regular expression both trims the blanks and checks the notation;
    a text that does not match gives the empty string, which casts to null.
    """
    value = F.regexp_extract(text, _PADDED_NUMBER, 1).try_cast("double")
    return F.when(F.abs(value) <= F.lit(1.7976931348623157e308), value)


def double_or_null(raw: Column) -> Column:
    return _number(raw.cast("string"))


def integer_or_null(raw: Column) -> Column:
    """Truncated toward zero; null unless the truncated value fits 32 bits."""
    value = _number(raw.cast("string"))
    fits = (value > F.lit(float(_INT_MIN) - 1.0)) & (value < F.lit(float(_INT_MAX) + 1.0))
    return F.when(fits, value.cast("int"))


def float_or_null(raw: Column) -> Column:
    value = _number(raw.cast("string"))
    return F.when(F.abs(value) <= F.lit(_FLOAT_MAX), value.cast("float"))


def boolean_or_null(raw: Column) -> Column:
    text = raw.cast("string")
    return F.when(text == F.lit("true"), F.lit(True)).when(text == F.lit("false"), F.lit(False))


def _day(text: Column) -> Column:
    """A real calendar day between years 1 and 9999, else null."""
    return F.when(F.substring(text, 1, 4) != F.lit("0000"), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))


def date_or_null(raw: Column) -> Column:
    """A UTC instant with millisecond precision, or null when no format fits."""
    text = raw.cast("string")
    day = _day(F.substring(text, 1, 10))
    hh = F.substring(text, 12, 2).try_cast("int")
    mi = F.substring(text, 15, 2).try_cast("int")
    ss = F.substring(text, 18, 2).try_cast("int")
    clock_ok = (hh < 24) & (mi < 60) & (ss < 60)
    day_seconds = F.unix_date(day).cast("long") * F.lit(86400)
    with_time = F.when(
        text.rlike(_DATE_TIME) & day.isNotNull() & clock_ok,
        F.timestamp_seconds(day_seconds + hh * 3600 + mi * 60 + ss),
    )
    midnight = F.when(text.rlike(_DATE) & day.isNotNull(), F.timestamp_seconds(day_seconds))
    digits = F.regexp_replace(text, "^0+(?=[0-9])", "")
    epoch = F.when(
        text.rlike(_DIGITS)
        & (F.length(digits) <= 15)
        & (digits.try_cast("long") <= F.lit(_MAX_EPOCH_MS)),
        F.timestamp_millis(digits.try_cast("long")),
    )
    return (
        F.when(text.rlike(_DATE_TIME), with_time)
        .when(text.rlike(_DATE), midnight)
        .otherwise(epoch)
    )


# How the raw text of each scalar type that can fail is read.
COERCIONS = {
    FieldType.DOUBLE: double_or_null,
    FieldType.INTEGER: integer_or_null,
    FieldType.FLOAT: float_or_null,
    FieldType.BOOLEAN: boolean_or_null,
    FieldType.DATE: date_or_null,
}
