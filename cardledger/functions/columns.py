"""Column-level cleaning rules for the raw feeds.

Every function maps a ``Column`` to a ``Column`` with built-in expressions only,
so the cleaning runs inside whole-stage code generation. Bad input gives NULL
rather than an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted by the rules below.
MONTH_YEAR_PATTERN = r"^[0-9]{2}/[0-9]{4}$"
SIGNED_DIGITS_PATTERN = r"^[+-]?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?$"


def _text(x: Column | str) -> Column:
    col = F.col(x) if isinstance(x, str) else x
    return col.cast("string")


def parse_money(x: Column | str) -> Column:
    """Money text such as ``$12.50`` or ``$-77.00`` as a double.

    Exactly one leading ``$`` is removed; whatever remains must be a number, so
    ``-$77.00``, ``$1,200``, ``$$5`` and `` $5`` give NULL.
    """
    return F.regexp_replace(_text(x), r"^[$]", "").try_cast("double")


def classify_amount(amount: Column | str) -> Column:
    """CREDIT above zero, ZERO at zero, DEBIT otherwise (NULL included)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a > 0, F.lit("CREDIT")).when(a == 0, F.lit("ZERO")).otherwise(F.lit("DEBIT"))


def gender_code(x: Column | str) -> Column:
    """F for female, M for male in any case, U for anything else; no trimming."""
    low = F.lower(_text(x))
    return F.when(low == "female", F.lit("F")).when(low == "male", F.lit("M")).otherwise(F.lit("U"))


def yes_no_code(x: Column | str) -> Column:
    """Y for yes, N for no in any case, U for anything else; no trimming."""
    low = F.lower(_text(x))
    return F.when(low == "yes", F.lit("Y")).when(low == "no", F.lit("N")).otherwise(F.lit("U"))


def month_start(x: Column | str) -> Column:
    """``MM/yyyy`` text as the first day of that month, else NULL.

    The shape is checked first, so ``2/2024``, ``02/24`` and ``13/2021`` give
    NULL independently of the session's date parser policy.
    """
    t = _text(x)
    ok = t.rlike(MONTH_YEAR_PATTERN)
    month = F.substring(t, 1, 2).try_cast("int")
    year = F.substring(t, 4, 4).try_cast("int")
    valid = ok & month.between(1, 12) & (year >= 1)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def month_end(x: Column | str) -> Column:
    """``MM/yyyy`` text as the last day of that month, else NULL."""
    return F.last_day(month_start(x))


def zip_to_int(x: Column | str) -> Column:
    """Postal code text such as ``501.0`` truncated to an integer; NULL if it does not fit."""
    return _text(x).try_cast("double").try_cast("int")


def text_to_timestamp(x: Column | str) -> Column:
    """ISO date and time as a timestamp without time zone; NULL when invalid, incomplete or with a zone."""
    return F.when(_text(x).rlike(DATE_TIME_PATTERN), _text(x).try_cast("timestamp_ntz"))


def month_key(x: Column | str) -> Column:
    """Year and unpadded month of a date-time text, such as ``2010-1``; NULL when invalid."""
    return period_of(text_to_timestamp(x))


def period_of(time: Column | str) -> Column:
    """Year and unpadded month of a timestamp, such as ``2010-1``."""
    return F.concat(F.year(time).cast("string"), F.lit("-"), F.month(time).cast("string"))


def year_key(x: Column | str) -> Column:
    """Second ``/``-separated piece of a text, unchecked; NULL when there is none."""
    return F.get(F.split(_text(x), "/"), 1)


def code_to_int(x: Column | str) -> Column:
    """A code written as an optional sign and digits (after trimming spaces) as an int."""
    t = F.trim(_text(x))
    return F.when(t.rlike(SIGNED_DIGITS_PATTERN), t.try_cast("int"))


def digits_to_int(x: Column | str) -> Column:
    """Text made only of digits as an int (``007`` is 7), else NULL."""
    t = _text(x)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("int"))


def to_int(x: Column | str) -> Column:
    """Any integer or text value as an int; NULL when it is not a number in int range."""
    col = F.col(x) if isinstance(x, str) else x
    return col.try_cast("int")


def to_bigint(x: Column | str) -> Column:
    col = F.col(x) if isinstance(x, str) else x
    return col.try_cast("bigint")


def to_double(x: Column | str) -> Column:
    col = F.col(x) if isinstance(x, str) else x
    return col.try_cast("double")
