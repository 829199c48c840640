"""Tiny source tables built in tests, with the declared schemas of the raw extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from almoner.sources.loader import Sources
from almoner.sources.schemas import SCHEMAS, TABLES

D = dt.date.fromisoformat


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"{name}: unknown columns {unknown}"
    data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark, **rows: list[dict]) -> Sources:
    """All twelve tables; the ones not given are empty."""
    return Sources({name: table(spark, name, rows.get(name, [])) for name in TABLES})


def person(emplid: str, **kw) -> dict:
    base = {"emplid": emplid, "address1": "1 Main St", "state": "IL", "postal": "60601-0001", "country": "USA"}
    base.update(kw)
    return base


def gift(session_no: int, gift_no: int, gift_dt: str, amt, **kw) -> dict:
    base = {
        "session_no": session_no,
        "gift_no": gift_no,
        "gift_dt": D(gift_dt),
        "gift_amt": money(amt),
        "gift_amt_entry": money(amt),
        "gift_type": "CASH",
        "tender_type": "CK",
        "adjustment_flg": "N",
        "business_unit": "ORG",
        "institution": "ORG",
    }
    base.update(kw)
    return base


def credit(session_no: int, gift_no: int, emplid: str = " ", ext_org_id: str = " ", **kw) -> dict:
    base = {
        "session_no": session_no,
        "gift_no": gift_no,
        "emplid": emplid,
        "ext_org_id": ext_org_id,
        "sa_id_type": "P" if emplid.strip() else "O",
        "recognition_pct": money(100),
        "recognition_type": "H",
    }
    base.update(kw)
    return base


def split(session_no: int, gift_no: int, designation: str, amt, pct=100, **kw) -> dict:
    base = {
        "session_no": session_no,
        "gift_no": gift_no,
        "designation": designation,
        "intv_cd": "I1",
        "designation_pct": money(pct),
        "des_pct_amt": money(amt),
        "motivation_cd": "MAIL",
        "av_inst_type": "ED",
    }
    base.update(kw)
    return base


def session(session_no: int, post_dt: str | None, status: str = "P") -> dict:
    return {"session_no": session_no, "sess_status": status, "av_post_dt": D(post_dt) if post_dt else None}


def account(designation: str, inst_type: str = "ED", fasb: str | None = "1") -> dict:
    return {"designation": designation, "av_inst_type": inst_type, "av_fasb_type": fasb}
