"""Money arithmetic in exact decimals.

Feed values arrive as doubles. They are read as the decimals they print as
(a cast from double to decimal goes through the shortest printed form), all
arithmetic is exact, and each stored amount is rounded to cents on its own,
halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working types: wide enough for any realistic price, rate and quantity, and
# narrow enough that products stay exact below Spark's 38-digit limit.
PRICE_TYPE = "decimal(16,6)"
RATE_TYPE = "decimal(9,6)"
QUANTITY_TYPE = "decimal(10,0)"
CENTS_TYPE = "decimal(10,2)"
SUM_TYPE = "decimal(20,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def printed_decimal(c: str | Column, dtype: str = PRICE_TYPE) -> Column:
    """A double read as the decimal it prints as."""
    return _col(c).cast(dtype)


def to_cents(c: str | Column, dtype: str = CENTS_TYPE) -> Column:
    """Round an exact decimal to cents, halves away from zero."""
    return F.round(_col(c), 2).cast(dtype)


def sale_amounts(quantity: str | Column, unit_price: str | Column, discount_rate: str | Column) -> dict[str, Column]:
    """Exact sale amounts rounded to cents independently.

    total = quantity x price; discount = total x rate; net = total - discount.
    NULL inputs propagate.
    """
    q = _col(quantity).cast(QUANTITY_TYPE)
    p = printed_decimal(unit_price, PRICE_TYPE)
    r = printed_decimal(discount_rate, RATE_TYPE)
    total = q * p
    discount = total * r
    net = total - discount
    return {
        "total_amount": to_cents(total),
        "discount_amount": to_cents(discount),
        "net_amount": to_cents(net),
    }


def line_amount(quantity: str | Column, unit_price: str | Column, discount: str | Column) -> Column:
    """Operational order line amount: quantity x unit price x (1 - discount), as double."""
    return _col(quantity).cast("double") * _col(unit_price).cast("double") * (F.lit(1.0) - _col(discount))
