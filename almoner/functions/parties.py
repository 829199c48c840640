"""Expressions over party ids, household ids and code lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = " "


def is_blank(c: Column) -> Column:
    """True for the one-space "no value" marker; NULL stays NULL."""
    return c == F.lit(BLANK)


def has_value(c: Column) -> Column:
    """Neither NULL nor blank."""
    return c.isNotNull() & (c != F.lit(BLANK))


def donor_id(emplid: Column, ext_org_id: Column) -> Column:
    """The credited party: the person id, or the organisation id when it is blank or NULL."""
    return F.when(has_value(emplid), emplid).otherwise(ext_org_id)


def household_of_pair(emplid: Column, spouse: Column) -> Column:
    """Household id of a person: own id alone, or both ids in binary order joined by '-'.

    Leading spaces and hyphens are stripped from the pair, so a blank spouse
    yields the person's own id.
    """
    pair = F.concat(F.least(emplid, spouse), F.lit("-"), F.greatest(emplid, spouse))
    return F.when(spouse.isNull(), emplid).otherwise(F.ltrim(pair, F.lit(" -")))


def concat_present(*parts: Column) -> Column:
    """Concatenate, skipping NULL parts; NULL when every part is NULL."""
    return F.nullif(F.concat_ws("", *parts), F.lit(""))


def sorted_code_list(codes: Column) -> Column:
    """Comma-joined codes of an array in binary order, repeats kept; NULL when none."""
    present = F.filter(codes, lambda x: x.isNotNull())
    return F.when(F.size(present) > 0, F.array_join(F.array_sort(present), ","))
