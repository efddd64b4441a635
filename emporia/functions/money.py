"""Money arithmetic.

A line's amount is quantity x unit_price x (1 - discount). Summing doubles in
a distributed aggregate depends on how rows fall into partitions, so amounts
are computed and summed as decimals and only turned into doubles at the end.
That makes every total independent of partitioning and of the plan chosen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type of one line's amount; sums of it widen to decimal(38, 8).
AMOUNT_TYPE = "decimal(28,8)"


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price",
                discount: str = "discount") -> Column:
    """Exact decimal amount of an order line; NULL when any factor is NULL."""
    return (
        F.col(quantity).cast("decimal(10,0)")
        * F.col(unit_price).cast("decimal(18,6)")
        * (F.lit(1) - F.col(discount).cast("decimal(9,6)"))
    ).cast(AMOUNT_TYPE)


def line_cost(quantity: str = "quantity", cost: str = "cost") -> Column:
    """Exact decimal cost of an order line at the product's unit cost."""
    return (F.col(quantity).cast("decimal(20,0)") * F.col(cost).cast("decimal(18,6)")).cast("decimal(38,8)")


def money(column: Column | str, places: int | None = 2) -> Column:
    """Round a decimal amount half-up to `places` and return it as a double."""
    c = F.col(column) if isinstance(column, str) else column
    return (F.round(c, places) if places is not None else c).cast("double")


def ratio(numerator: Column, denominator: Column, places: int | None = None) -> Column:
    """numerator / denominator as a double; NULL instead of an error on zero."""
    r = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.round(r, places) if places is not None else r
