"""Loading the raw extracts: declared schemas, empty strings, and hard failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from almoner.sources import loader
from almoner.sources.loader import SourceSchemaError
from almoner.sources.schemas import SCHEMAS, TABLES


def test_every_table_loads_with_its_declared_schema(spark, sf0001):
    src = loader.load_sources(spark, sf0001)
    for name in TABLES:
        assert src[name].schema == SCHEMAS[name], name


def test_empty_strings_become_null_everywhere(spark, sf0001, tmp_path):
    """Two made-up people: '' in plain columns and inside list elements, next to a blank."""
    df = spark.createDataFrame(
        [("1", "", "x", [("", "Y"), None]), ("2", " ", "", [])],
        "emplid string, address1 string, state string, constituent_types array<struct<cnst_type:string,cnst_type_past_flg:string>>",
    )
    folder = tmp_path / "src"
    full = loader.read_raw(spark, sf0001, "crm_personal_data").limit(0)
    for c in full.columns:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(full.schema[c].dataType))
    df.select(*full.columns).write.parquet(str(folder / "crm_personal_data.parquet"))
    got = {r.emplid: r for r in loader.load_table(spark, str(folder), "crm_personal_data").collect()}
    assert got["1"].address1 is None
    assert got["2"].address1 == " "
    assert got["2"].state is None
    assert got["1"].constituent_types[0].cnst_type is None
    assert got["1"].constituent_types[1] is None


def test_report_counts_rows_and_empty_strings(spark, sf0001):
    report = {r.table_name: r for r in loader.load_report(spark, sf0001).collect()}
    assert set(report) == set(TABLES)
    raw = spark.read.parquet(os.path.join(sf0001, "gift_details.parquet"))
    assert report["gift_details"].row_count == raw.count()
    assert all(r.empty_to_null >= 0 for r in report.values())


def test_missing_column_is_an_error(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "account_master.parquet")).drop("av_fasb_type")
    raw.write.parquet(str(tmp_path / "account_master.parquet"))
    with pytest.raises(SourceSchemaError, match="missing column av_fasb_type"):
        loader.load_table(spark, str(tmp_path), "account_master")


def test_value_that_does_not_fit_is_an_error(spark, tmp_path):
    df = spark.createDataFrame([("1", "abc")], "zip string, territory_code string")
    df.write.parquet(str(tmp_path / "zip_territories.parquet"))
    with pytest.raises(Exception, match="does not fit"):
        loader.load_table(spark, str(tmp_path), "zip_territories").collect()


def test_widening_type_is_accepted(spark, tmp_path):
    df = spark.createDataFrame([("1", 7)], "zip string, territory_code bigint")
    df.write.parquet(str(tmp_path / "zip_territories.parquet"))
    assert loader.load_table(spark, str(tmp_path), "zip_territories").collect()[0].territory_code == 7


@pytest.mark.parametrize("kind, value", [("string", "x7"), ("double", 7.9), ("bigint", 1 << 40), ("decimal(5,1)", "7.5")])
def test_the_report_stops_at_a_value_that_does_not_fit(spark, sf0001, tmp_path, kind, value):
    for name in TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).limit(2)
        if name == "zip_territories":
            df = df.withColumn("territory_code", F.lit(value).cast(kind))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(Exception, match="zip_territories.territory_code: a value does not fit int"):
        loader.load_report(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="does not fit int"):
        loader.verify_types(spark, str(tmp_path))


def test_whole_numbers_of_another_type_load(spark, tmp_path):
    df = spark.createDataFrame([("1", 7.0), ("2", None)], "zip string, territory_code double")
    df.write.parquet(str(tmp_path / "zip_territories.parquet"))
    assert [r.territory_code for r in loader.load_table(spark, str(tmp_path), "zip_territories").collect()] == [7, None]
