"""Column expressions shared by the reports, metrics and rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity="quantity", unit_price="unit_price", discount="discount") -> Column:
    """Discounted value of an order line: quantity x price x (1 - discount/100).

    A NULL discount gives a NULL total, so sums count the line's units but not
    its revenue.
    """
    q, p, d = (F.col(c) if isinstance(c, str) else c for c in (quantity, unit_price, discount))
    return q.cast("double") * p * (F.lit(1.0) - d.cast("double") / F.lit(100.0))


def full_name(first="first_name", last="last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def us_week(date_col) -> Column:
    """Week of the year with weeks starting on Sunday and week 1 holding 1 January.

    Equals 1 + the number of Sundays after 1 January up to and including the
    date, so the value runs 1..54; ISO weeks differ.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def text_key(col) -> Column:
    """Comparison key for text that ignores case and trailing blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))
