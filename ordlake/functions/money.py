"""Money arithmetic.

Sums are exact: each line value is ``quantidade * preco`` with the price taken
as the decimal it was typed as (up to six places), summed in decimal and then
turned into the nearest double. Rounding to cents is NumPy-style ``rint`` on
the scaled double (ties to even), which neither ``round`` (half up) nor
``bround`` (ties to even on the decimal value) reproduces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Price precision: 18 integer digits and 6 decimal places.
PRICE_DECIMAL = T.DecimalType(24, 6)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_line_value(quantity: str | Column, price: str | Column) -> Column:
    """``quantity * price`` as an exact decimal; null when either side is null."""
    return _col(quantity).cast(T.DecimalType(20, 0)) * _col(price).cast(PRICE_DECIMAL)


def line_value(quantity: str | Column, price: str | Column) -> Column:
    """``quantity * price`` as an unrounded double (the stored ``valor_total``)."""
    return _col(quantity) * _col(price)


def exact_sum(value: Column) -> Column:
    """Exact decimal sum, 0 when every value is null (aggregate expression)."""
    return F.coalesce(F.sum(value), F.lit(0).cast(T.DecimalType(38, 6)))


def to_double(value: Column) -> Column:
    """The double nearest to a decimal value."""
    return value.cast(T.DoubleType())


def round_money(value: str | Column) -> Column:
    """Round a double to cents: ``rint(x * 100) / 100`` (nearest, ties to even)."""
    return F.rint(_col(value) * F.lit(100.0)) / F.lit(100.0)


def _times_1000_error(x: Column, product: Column) -> Column:
    """Exact error of the double product ``x * 1000`` (Dekker's two-product).

    ``x`` is split into two halves of 26 bits (Veltkamp), each of which
    multiplies by 1000 without rounding, so ``product + error`` is exact.
    """
    t = x * F.lit(134217729.0)
    hi = t - (t - x)
    lo = x - hi
    return (hi * F.lit(1000.0) - product) + lo * F.lit(1000.0)


def money_text(value: str | Column) -> Column:
    """Two-decimal text of a double, rounded from its exact binary value, ties to even.

    Casting a double to decimal goes through its shortest decimal form ``s``.
    Rounding ``s`` to cents is right unless ``s`` sits exactly on a half cent
    (three decimals ending in 5); then the true binary value lies just above
    or below ``s`` and decides, which the exact product ``x * 1000`` tells.
    '.' separates decimals and there is no grouping.
    """
    x = _col(value)
    shortest = x.cast(T.DecimalType(38, 18))
    mills = shortest * F.lit(1000)
    is_tie = (mills == F.floor(mills)) & (F.pmod(mills, F.lit(10)) == F.lit(5))
    product = x * F.lit(1000.0)
    n_mills = mills.cast(T.DoubleType())
    side = F.when(product != n_mills, F.signum(product - n_mills)).otherwise(
        F.signum(_times_1000_error(x, product))
    )
    lower = F.floor(mills / F.lit(10))
    even_pick = F.when(F.pmod(lower, F.lit(2)) == 0, lower).otherwise(lower + F.lit(1))
    cents = F.when(side > 0, lower + F.lit(1)).when(side < 0, lower).otherwise(even_pick)
    tie_text = (cents.cast(T.DecimalType(38, 0)) / F.lit(100)).cast(T.DecimalType(38, 2))
    plain = F.bround(shortest, 2).cast(T.DecimalType(38, 2))
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.when(is_tie, tie_text).otherwise(plain).cast(T.StringType())
    )
