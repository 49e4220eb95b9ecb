"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Text in exactly that format, which a cast reads faster than a parser with a pattern. A year 0 is left to the parser.
PLAIN_SALE_TS = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_FIRST_FORMAT = "d-M-yyyy"

# Full English month and weekday names, blank-padded to nine characters the
# way the warehouse calendar stores them.
NAME_WIDTH = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_timestamp(c: str | Column, fmt: str = SALE_TS_FORMAT) -> Column:
    """True when the trimmed text is a real date-time in exactly ``fmt``.

    Impossible dates (30 February), a missing time, ``''`` and NULL are all
    false. Parsing is strict and does not depend on the session time zone.
    """
    return F.coalesce(F.try_to_timestamp(F.trim(_col(c)), F.lit(fmt)).isNotNull(), F.lit(False))


def strict_timestamp(c: str | Column, fmt: str = SALE_TS_FORMAT) -> Column:
    """The trimmed text as a zone-less timestamp; NULL unless it is valid."""
    text = F.trim(_col(c))
    if fmt == SALE_TS_FORMAT:
        plain = F.when(text.rlike(PLAIN_SALE_TS), text.try_cast("timestamp_ntz"))
        return plain.when(is_strict_timestamp(text, fmt), F.to_timestamp_ntz(text, F.lit(fmt)))
    return F.when(is_strict_timestamp(text, fmt), F.to_timestamp_ntz(text, F.lit(fmt)))


def flexible_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text (trimmed).

    ``''`` and NULL give NULL, a date alone gives midnight. Other text makes
    the job fail, as a strict loader should.
    """
    text = F.trim(_col(c))
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp_ntz"))
        .when(F.length(text) <= 10, F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd")))
        .otherwise(F.to_timestamp_ntz(text, F.lit(SALE_TS_FORMAT)))
    )


def day_first_timestamp(c: str | Column) -> Column:
    """Parse day-month-year text with ``-`` (leading zeros optional).

    Trimmed ``''`` or NULL gives NULL; text that is not a real date raises.
    """
    text = F.trim(_col(c))
    return F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.to_timestamp_ntz(text, F.lit(DAY_FIRST_FORMAT))
    )


def date_id(c: str | Column) -> Column:
    """``yyyymmdd`` as an integer."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name_padded(c: str | Column, pad: bool = True) -> Column:
    """Full English month name, blank-padded to nine characters."""
    name = F.date_format(_col(c), "MMMM")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def day_name_padded(c: str | Column, pad: bool = True) -> Column:
    """Full English weekday name, blank-padded to nine characters."""
    name = F.date_format(_col(c), "EEEE")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def day_of_week_sunday0(c: str | Column) -> Column:
    """Day of week with Sunday 0 and Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def day_part(hour: str | Column) -> Column:
    """Part of the day of an hour 0-23: Morning 5-11, Afternoon 12-16,
    Evening 17-20, otherwise Night."""
    h = _col(hour)
    return (
        F.when(h.between(5, 11), "Morning")
        .when(h.between(12, 16), "Afternoon")
        .when(h.between(17, 20), "Evening")
        .otherwise("Night")
    )


def month_start(c: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed difference of two zone-less timestamps in hours (double)."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return micros / F.lit(3_600_000_000.0)
