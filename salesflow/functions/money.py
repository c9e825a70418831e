"""Money arithmetic on 64-bit whole currency units.

Measures are widened to BIGINT before any product, and the ``try_`` forms turn
a (practically impossible) 64-bit overflow into NULL instead of failing a
whole job under ANSI mode; the report-contract check then flags the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _long(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("bigint")


def total_cost_price(cost, quantity) -> Column:
    """Unit cost × quantity."""
    return F.try_multiply(_long(cost), _long(quantity))


def total_selling_cost(cost, quantity, expenses, include_cost: bool = True) -> Column:
    """Cost of goods plus selling expenses; the first report versions used expenses alone."""
    if not include_cost:
        return _long(expenses)
    return F.try_add(total_cost_price(cost, quantity), _long(expenses))


def profit(revenue, cost, quantity, expenses) -> Column:
    """Revenue − (unit cost × quantity + expenses); negative for a loss."""
    return F.try_subtract(_long(revenue), total_selling_cost(cost, quantity, expenses))
