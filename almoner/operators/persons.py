"""People and households: one enriched row per CRM person.

Every per-person lookup is reduced to one row per ``emplid`` before it is
joined, so the person table keeps exactly one row per person whatever the
child tables hold.  Code lists nested in the person row are built with
higher-order array functions and need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almoner.config import DEFAULT, Config
from almoner.functions.parties import BLANK, household_of_pair, sorted_code_list
from almoner.operators.common import bounded_broadcast, merged


def _alternate(field: str) -> F.Column:
    """The ``_other`` value behind a blank first address line and blank field."""
    a1 = F.col("address1")
    value = F.col(field)
    return F.when((a1 == F.lit(BLANK)) & (value == F.lit(BLANK)), F.col(f"{field}_other")).otherwise(value)


def resolve_address(people: DataFrame) -> DataFrame:
    """Replace state, postal and country by the resolved values; postal is cut to 5 characters."""
    return people.withColumns(
        {
            "state": _alternate("state"),
            "postal": F.substring(_alternate("postal"), 1, 5),
            "country": _alternate("country"),
        }
    )


def territory_lookup(zips: DataFrame) -> DataFrame:
    """One row per zip with its territory, and the number of source rows behind it."""
    return zips.groupBy("zip").agg(
        F.count(F.lit(1)).alias("_zip_rows"), F.min("territory_code").alias("_territory")
    )


def assign_territory(people: DataFrame, zips: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Add ``territory`` from the resolved ``postal``; fail when a matched zip has two rows."""
    lookup = bounded_broadcast(territory_lookup(zips), cfg.broadcast_row_limit, source=zips)
    joined = people.join(lookup, people["postal"] == lookup["zip"], "left")
    message = F.concat(F.lit("zip_territories holds more than one row for zip "), F.col("zip"))
    territory = F.when(F.col("_zip_rows") > 1, F.raise_error(message)).otherwise(F.col("_territory"))
    return joined.withColumn("territory", territory.cast("int")).drop("zip", "_zip_rows", "_territory")


def person_age(people: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Add ``age``: months from birth to ``as_of`` over 12, rounded half away from zero."""
    months = F.months_between(F.lit(cfg.as_of), F.col("birthdate"), roundOff=False)
    return people.withColumn("age", F.round(months / 12, 0).cast("int"))


def spouse_candidates(relationships: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Active spouse rows; the related id may be missing."""
    return relationships.where(
        (F.col("eff_status") == F.lit("A")) & F.col("people_relation").isin(*cfg.spouse_relations)
    )


def link_spouses(people: DataFrame, relationships: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Add ``spouse_emplid``: the smallest related id among the person's active spouse rows."""
    spouses = (
        spouse_candidates(relationships, cfg)
        .groupBy(F.col("emplid").alias("_sp_emplid"))
        .agg(F.min("emplid_related").alias("spouse_emplid"))
    )
    return people.join(merged(spouses), people["emplid"] == spouses["_sp_emplid"], "left").drop("_sp_emplid")


def form_households(people: DataFrame) -> DataFrame:
    """Add ``household_id`` from ``emplid`` and ``spouse_emplid`` (one hop only)."""
    return people.withColumn("household_id", household_of_pair(F.col("emplid"), F.col("spouse_emplid")))


def constituent_type_list(people: DataFrame) -> DataFrame:
    """Add ``constituent_type_codes``: current types, sorted and comma-joined."""
    current = F.filter(
        "constituent_types",
        lambda x: x["cnst_type_past_flg"].isNotNull() & (x["cnst_type_past_flg"] != F.lit("N")),
    )
    codes = F.transform(current, lambda x: x["cnst_type"])
    return people.withColumn("constituent_type_codes", sorted_code_list(codes))


def service_indicator_list(people: DataFrame) -> DataFrame:
    """Add ``service_indicator_codes`` under the source rule: open, or ending before activation."""
    kept = F.filter(
        "service_indicators",
        lambda x: x["scc_si_end_dt"].isNull() | (x["scc_si_end_dt"] < x["srvc_ind_active_dt"]),
    )
    codes = F.transform(kept, lambda x: x["srvc_ind_cd"])
    return people.withColumn("service_indicator_codes", sorted_code_list(codes))


def involvement_lists(involvements: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row per person: comma list of stewardship codes under the source end-date rule.

    Rows are first counted per (person, code) so a person with very many rows
    never gathers them in one task: the list is rebuilt from the bounded set
    of distinct codes and their counts.
    """
    kept = involvements.where(
        (F.col("invlv_ctgy_cd") == F.lit(cfg.involvement_category))
        & (F.col("end_dt").isNull() | (F.col("end_dt") < F.col("start_dt")))
        & F.col("invlv_cd").isNotNull()
    )
    counted = kept.groupBy("emplid", "invlv_cd").agg(F.count(F.lit(1)).alias("_n"))
    per_person = counted.groupBy("emplid").agg(
        F.array_sort(F.collect_list(F.struct("invlv_cd", "_n"))).alias("_codes")
    )
    repeated = F.flatten(F.transform("_codes", lambda x: F.array_repeat(x["invlv_cd"], x["_n"].cast("int"))))
    return per_person.select(
        F.col("emplid").alias("_inv_emplid"), F.array_join(repeated, ",").alias("involvement_codes")
    )


def involvement_code_list(people: DataFrame, involvements: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Add ``involvement_codes`` to each person."""
    lists = involvement_lists(involvements, cfg)
    return people.join(merged(lists), people["emplid"] == lists["_inv_emplid"], "left").drop("_inv_emplid")


# Declared columns of the person summary table.
PERSON_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("emplid", T.StringType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("territory", T.IntegerType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("spouse_emplid", T.StringType()),
        T.StructField("dt_of_death", T.DateType()),
        T.StructField("constituent_types", T.StringType()),
        T.StructField("service_indicators", T.StringType()),
        T.StructField("involvement_codes", T.StringType()),
        T.StructField("source_code", T.StringType()),
    ]
)


def person_summary(
    people: DataFrame,
    relationships: DataFrame,
    involvements: DataFrame,
    zips: DataFrame,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """One enriched row per CRM person, with its household id."""
    df = resolve_address(people)
    df = assign_territory(df, zips, cfg)
    df = person_age(df, cfg)
    df = link_spouses(df, relationships, cfg)
    df = form_households(df)
    df = constituent_type_list(df)
    df = service_indicator_list(df)
    df = involvement_code_list(df, involvements, cfg)
    return df.select(
        "emplid",
        "household_id",
        "state",
        "postal",
        "country",
        "territory",
        "birthdate",
        "age",
        F.col("sex").alias("gender"),
        F.col("mar_status").alias("marital_status"),
        "spouse_emplid",
        "dt_of_death",
        F.col("constituent_type_codes").alias("constituent_types"),
        F.col("service_indicator_codes").alias("service_indicators"),
        "involvement_codes",
        "source_code",
    )


def households(people: DataFrame, relationships: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Person to household map: ``emplid``, ``spouse_emplid``, ``household_id``."""
    df = link_spouses(people.select("emplid"), relationships, cfg)
    return form_households(df)


def household_roster(persons: DataFrame) -> DataFrame:
    """Members of each household (at most two, so the member list is bounded)."""
    return persons.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.array_sort(F.collect_list("emplid")).alias("members"),
        F.count("dt_of_death").alias("deceased_members"),
    )


def spouse_link_audit(people: DataFrame, relationships: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Persons whose active spouse links are ambiguous, one-way or leave the CRM.

    A person whose spouse rows all lack the related id has 0 ``spouse_rows``.
    """
    active = spouse_candidates(relationships, cfg).select("emplid", "emplid_related").distinct()
    per_person = active.groupBy("emplid").agg(
        F.count("emplid_related").alias("spouse_rows"), F.min("emplid_related").alias("chosen_spouse")
    )
    ids = people.select(F.col("emplid").alias("_crm_emplid"))
    linked = per_person.join(merged(ids), per_person["emplid"] == ids["_crm_emplid"], "left_semi")
    back = active.select(F.col("emplid").alias("_back_from"), F.col("emplid_related").alias("_back_to"))
    back = back.withColumn("_reciprocal", F.lit(True))
    out = linked.join(
        merged(back),
        (linked["chosen_spouse"] == back["_back_from"]) & (linked["emplid"] == back["_back_to"]),
        "left",
    )
    out = out.join(merged(ids), out["chosen_spouse"] == ids["_crm_emplid"], "left")
    out = out.select(
        "emplid",
        "spouse_rows",
        "chosen_spouse",
        F.coalesce(F.col("_reciprocal"), F.lit(False)).alias("reciprocal"),
        F.col("_crm_emplid").isNotNull().alias("spouse_in_crm"),
    )
    return out.where((F.col("spouse_rows") > 1) | ~F.col("reciprocal") | ~F.col("spouse_in_crm"))
