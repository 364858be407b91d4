"""Sales amount and unit-price repair.

Both repairs read only the raw values of the line. They must be computed in
one projection: chaining them would let the price rule see repaired sales.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierforge.functions.text import col


def line_amount(quantity: str | Column, price: str | Column) -> Column:
    """quantity x price as BIGINT (never overflows for INT inputs)."""
    return col(quantity).cast("long") * col(price).cast("long")


def repair_sales(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Sales that are NULL, <= 0 or unequal to quantity x price become
    |quantity| x |price|. A comparison with a NULL operand does not repair."""
    s, q, p = col(sales), col(quantity), col(price)
    broken = s.isNull() | (s <= 0) | (s.cast("long") != line_amount(q, p))
    fixed = (F.abs(q.cast("long")) * F.abs(p.cast("long"))).cast("int")
    return F.when(broken, fixed).otherwise(s)


def truncating_div(a: str | Column, b: str | Column) -> Column:
    """Integer division truncating toward zero; NULL when b is 0 or either is NULL."""
    a, b = col(a).cast("long"), col(b).cast("long")
    magnitude = F.floor(F.abs(a) / F.nullif(F.abs(b), F.lit(0)))
    return F.signum(a).cast("long") * F.signum(b).cast("long") * magnitude


def repair_price(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """A price that is NULL or below 1 becomes raw sales div |quantity|
    (truncated toward zero; NULL when quantity is 0 or NULL)."""
    s, q, p = col(sales), col(quantity), col(price)
    derived = truncating_div(s, F.abs(q.cast("long"))).cast("int")
    return F.when(p.isNull() | (p < 1), derived).otherwise(p)


def amount_broken(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Any of the three NULL or <= 0, or sales unequal to quantity x price."""
    s, q, p = col(sales), col(quantity), col(price)
    return F.coalesce(
        s.isNull() | q.isNull() | p.isNull()
        | (s <= 0) | (q <= 0) | (p <= 0)
        | (s.cast("long") != line_amount(q, p)),
        F.lit(True))
