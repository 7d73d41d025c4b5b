"""Scalar column expressions.

Each function returns a ``Column`` made only of built-in Spark functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Floating not-a-number becomes null, so it counts as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def cancellation_flag(invoice: str | Column) -> Column:
    """True when the invoice number starts with an uppercase ``C``; null gives false."""
    return F.coalesce(_col(invoice).startswith("C"), F.lit(False))


def valid_purchase_flag(
    customer_id: str | Column,
    is_cancellation: str | Column,
    quantity: str | Column,
    unit_price: str | Column,
) -> Column:
    """Known customer, not a cancellation, positive quantity and positive price.

    Any null part makes the flag false, never null.
    """
    cond = (
        _col(customer_id).isNotNull()
        & ~_col(is_cancellation)
        & (_col(quantity) > 0)
        & (_col(unit_price) > 0)
    )
    return F.coalesce(cond, F.lit(False))


def round_half_even_6(c: str | Column) -> Column:
    """Round to six decimals, halves to even, on the scaled double."""
    return F.rint(_col(c) * F.lit(1e6)) / F.lit(1e6)


def price_key(line_total: str | Column, quantity: str | Column) -> Column:
    """Unit price implied by a line, rounded to six places; 0.0 at zero quantity.

    Returns and the purchases they cancel match on this value, so a return
    priced differently from its purchase does not net against it.
    """
    q = _col(quantity)
    return F.when(q == 0, F.lit(0.0)).otherwise(
        round_half_even_6(_col(line_total) / q.cast("double"))
    )


def whole_number_text(c: str | Column) -> Column:
    """A whole-valued number as its digits, without a fraction (456.0 gives '456')."""
    c = _col(c)
    return nan_to_null(c.cast("double")).cast("bigint").cast("string")


def midnight(day: str | dt.date | dt.datetime) -> Column:
    """The start of a calendar day as a ``timestamp_ntz`` literal.

    Built from the ISO date text, so neither the session nor the process
    time zone can shift it.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day[:10])
    if isinstance(day, dt.datetime):
        day = day.date()
    return F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")


def quarter_label(ts: str | Column) -> Column:
    """Calendar quarter as text, such as ``2017Q1``."""
    ts = _col(ts)
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))


def quintile_from_rank(below: str | Column, equal: str | Column, total: str | Column) -> Column:
    """Quintile 1-5 of a value from its average-tie percentile rank.

    With ``below`` rows smaller, ``equal`` rows equal (itself included) and
    ``total`` rows, the average rank over the total falls in one of the
    right-closed bins (0, .2], (.2, .4], ..., (.8, 1].  Integer arithmetic gives
    ceil(5 * (2b + n + 1) / (2N)) exactly.
    """
    b, n, t = _col(below), _col(equal), _col(total)
    num = F.lit(5) * (F.lit(2) * b + n + F.lit(1)) + F.lit(2) * t - F.lit(1)
    return F.floor(num / (F.lit(2) * t)).cast("bigint")


def whole_number(value: Column) -> Column:
    """A double as a long; null if it is missing, has a fraction or doesn't fit."""
    return F.when(value % 1 == 0, value.try_cast("bigint"))
