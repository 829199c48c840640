"""Gift-officer assignments mapped to households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.functions.parties import has_value
from almoner.operators.common import attach_person_household


def active_assignments(assignments: DataFrame, households: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Open assignments with a listed purpose, each mapped to a household.

    A CRM person maps to their household.  Otherwise the person id is used
    when it has a value, and else the organisation id.  With
    ``assignment_person_fallback`` off, a person missing from the CRM falls
    straight to the organisation id.
    """
    open_rows = assignments.where(F.col("end_dt").isNull() & F.col("purpose_cd").isin(*cfg.assignment_purposes))
    joined = attach_person_household(open_rows, "emplid", households)
    if cfg.assignment_person_fallback:
        fallback = F.when(has_value(F.col("emplid")), F.col("emplid")).otherwise(F.col("ext_org_id"))
    else:
        fallback = F.col("ext_org_id")
    return joined.select(
        F.coalesce(F.col("person_household"), fallback).alias("household_id"), "staff_id", "purpose_cd"
    )


def household_assignments(active: DataFrame) -> DataFrame:
    """One assignment per household: smallest purpose code, then smallest staff id.

    A min over (purpose, staff) is a partial aggregation, so an officer or a
    household with a very large number of rows is combined before the shuffle.
    """
    best = active.groupBy("household_id").agg(F.min(F.struct("purpose_cd", F.col("staff_id").isNull().alias("_unnamed"), "staff_id")).alias("_best"))
    return best.select("household_id", F.col("_best.staff_id").alias("staff_id"), F.col("_best.purpose_cd").alias("purpose_cd"))
