"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: str | Column) -> Column:
    """Keep only Unicode decimal digits, as written (full-width stay full-width).

    Country codes and extensions keep their digits; text such as ``n/a``
    becomes ``''``. NULL stays NULL.
    """
    return F.regexp_replace(_col(c), r"[^\p{Nd}]", "")


def zero_pad(c: str | Column, width: int = 5) -> Column:
    """Left-pad with zeros to ``width`` characters, never truncating.

    A leading ``-`` stays in front of the zeros (``-12`` gives ``-0012``),
    as Python's ``str.zfill`` does.
    """
    col = _col(c)
    signed = col.startswith("-") | col.startswith("+")
    padded_signed = F.concat(F.substring(col, 1, 1), F.lpad(F.substring(col, 2, 1 << 30), width - 1, "0"))
    return (
        F.when(F.length(col) >= width, col)
        .when(signed, padded_signed)
        .otherwise(F.lpad(col, width, "0"))
    )


def normalized_email(c: str | Column) -> Column:
    """Trimmed, lower-cased email; ``''`` becomes NULL so it never links."""
    value = F.lower(F.trim(_col(c)))
    return F.when(value != "", value)


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
