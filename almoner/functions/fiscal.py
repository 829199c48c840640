"""Fiscal calendar expressions.

A fiscal year runs from July 1 to June 30 and is named for the year it ends
in, so 1999-07-01 falls in FY 2000.  Everything here is a plain Column
expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_year(d: Column, start_month: int = 7) -> Column:
    """FY of a date: the calendar year, plus one from the start month on."""
    if start_month == 1:
        return F.year(d)
    return F.year(d) + F.when(F.month(d) >= F.lit(start_month), 1).otherwise(0)


def fiscal_quarter(d: Column, start_month: int = 7) -> Column:
    """1 for the first three months of the fiscal year, up to 4 for the last three."""
    return (F.pmod(F.month(d) - F.lit(start_month), F.lit(12)) / 3).cast("int") + 1


def two_digit_year(fy: Column) -> Column:
    """The last two digits of a year, zero-padded: 2000 gives '00'."""
    return F.lpad(F.pmod(fy, F.lit(100)).cast("string"), 2, "0")


def fiscal_label(fy: Column) -> Column:
    """Display label of a fiscal year: FY 2024 is '2023-24', FY 2000 is '1999-00'."""
    return F.concat((fy - 1).cast("string"), F.lit("-"), two_digit_year(fy))


def lifecycle_id(household_id: Column, fy: Column) -> Column:
    """Join key between gift lines and lifecycle rows: household, hyphen, two-digit FY.

    A missing household contributes nothing, so the key is still built.
    """
    return F.concat(F.coalesce(household_id, F.lit("")), F.lit("-"), two_digit_year(fy))


def label_fy(label: Column) -> Column:
    """Inverse of :func:`fiscal_label`: '2025-26' gives 2026."""
    return (F.split(label, "-").getItem(0).cast("int") + 1)
