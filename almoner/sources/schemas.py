"""Declared schemas of the twelve raw CRM and gift-processing extracts."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_L = T.LongType()
_MONEY = T.DecimalType(18, 2)
_PCT = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONSTITUENT_TYPE = _struct(("cnst_type", _S), ("cnst_type_past_flg", _S))
SERVICE_INDICATOR = _struct(
    ("srvc_ind_cd", _S), ("srvc_ind_active_dt", _D), ("scc_si_end_dt", _D)
)

SCHEMAS: dict[str, T.StructType] = {
    "crm_personal_data": _struct(
        ("emplid", _S),
        ("address1", _S),
        ("state", _S),
        ("state_other", _S),
        ("postal", _S),
        ("postal_other", _S),
        ("country", _S),
        ("country_other", _S),
        ("birthdate", _D),
        ("sex", _S),
        ("mar_status", _S),
        ("dt_of_death", _D),
        ("source_code", _S),
        ("constituent_types", T.ArrayType(CONSTITUENT_TYPE, True)),
        ("service_indicators", T.ArrayType(SERVICE_INDICATOR, True)),
    ),
    "crm_relationships": _struct(
        ("emplid", _S), ("emplid_related", _S), ("eff_status", _S), ("people_relation", _S)
    ),
    "crm_involvements": _struct(
        ("emplid", _S), ("invlv_cd", _S), ("invlv_ctgy_cd", _S), ("start_dt", _D), ("end_dt", _D)
    ),
    "crm_staff_assignments": _struct(
        ("emplid", _S), ("ext_org_id", _S), ("staff_id", _S), ("purpose_cd", _S), ("end_dt", _D)
    ),
    "org_addresses": _struct(("ext_org_id", _S), ("postal", _S)),
    "zip_territories": _struct(("zip", _S), ("territory_code", T.IntegerType())),
    "account_master": _struct(("designation", _S), ("av_inst_type", _S), ("av_fasb_type", _S)),
    "gift_details": _struct(
        ("session_no", _L),
        ("gift_no", _L),
        ("gift_dt", _D),
        ("gift_amt", _MONEY),
        ("gift_amt_entry", _MONEY),
        ("gift_type", _S),
        ("pledge_gift_no", _L),
        ("tender_type", _S),
        ("adjustment_flg", _S),
        ("business_unit", _S),
        ("institution", _S),
    ),
    "gift_sessions": _struct(("session_no", _L), ("sess_status", _S), ("av_post_dt", _D)),
    "gift_recognition": _struct(
        ("session_no", _L),
        ("gift_no", _L),
        ("emplid", _S),
        ("ext_org_id", _S),
        ("sa_id_type", _S),
        ("recognition_pct", _PCT),
        ("recognition_type", _S),
    ),
    "gift_designations": _struct(
        ("session_no", _L),
        ("gift_no", _L),
        ("designation", _S),
        ("intv_cd", _S),
        ("designation_pct", _PCT),
        ("des_pct_amt", _MONEY),
        ("motivation_cd", _S),
        ("av_inst_type", _S),
    ),
    "tx_data": _struct(
        ("session_no", _L),
        ("gift_no", _L),
        ("gift_source", _S),
        ("station_group", _S),
        ("primary_station", _S),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
