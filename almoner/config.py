"""Run configuration: every business literal the warehouse build depends on.

The values are passed into Spark expressions as literals, so Catalyst can fold
and push them down like any other constant.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

DEFAULT_AS_OF = _dt.date(2027, 1, 10)


@dataclass(frozen=True)
class Config:
    """Parameters of one warehouse build.

    ``as_of`` replaces the database clock: gifts dated after it do not count
    towards the data's own "now", ages are taken at it, and lifecycle history
    stops at it.
    """

    as_of: _dt.date = DEFAULT_AS_OF
    # First month of the fiscal year; the year is named for the June it ends in.
    fy_start_month: int = 7
    # Gifts count only when they belong to this business unit and institution.
    business_unit: str = "ORG"
    institution: str = "ORG"
    # Accounts of this FASB type are excluded from every gift table.
    excluded_fasb_types: tuple[str, ...] = ("4",)
    # Session status of a posted batch.
    posted_status: str = "P"
    # The fact rolls to the new fiscal year only this many days after July 1.
    rollover_grace_days: int = 19
    # The fact covers the current fiscal year and this many before it.
    history_years: int = 4
    # Lifecycle snapshots: the anchor year and the years before it.
    snapshot_years: int = 5
    # Relationship codes that mean "spouse or partner".
    spouse_relations: tuple[str, ...] = ("SP", "WI", "LP")
    # Involvement category whose codes are listed on the person.
    involvement_category: str = "STEW"
    # Involvement codes of the two household program flags.
    monthly_partner_code: str = "MPP"
    autogiver_code: str = "AGD"
    # Account program types: publication, radio; everything else is institute.
    publication_types: tuple[str, ...] = ("TW",)
    radio_types: tuple[str, ...] = ("RU", "MR", "SH")
    # Split program type that marks an organisation as a radio underwriter.
    underwriter_type: str = "RU"
    # Giving level thresholds on the best fiscal year, and the first calendar
    # year whose gifts count towards it.
    major_level: int = 10000
    mid_level: int = 1000
    level_min_year: int = 1996
    # Open assignment purposes, listed in priority order (alphabetical).
    assignment_purposes: tuple[str, ...] = ("GEN", "MAJ", "MGP", "MID", "PG")
    # When True, a credited person missing from the CRM keeps their own id as
    # household in the assignment table, as in every other table.
    assignment_person_fallback: bool = True
    # Largest dimension table (rows) that may be broadcast to every task.
    broadcast_row_limit: int = 1_000_000
    # Lifecycle status names with their display rank.
    status_order: tuple[tuple[str, int], ...] = field(
        default=(
            ("Key Multi-Year", 1),
            ("New Last Year", 2),
            ("Reactivated Last Year", 3),
            ("New Donor", 4),
            ("Recently Lapsed", 5),
            ("Lapsed", 6),
            ("Long Lapsed", 7),
            ("No Giving History", 8),
        )
    )

    def __post_init__(self) -> None:
        if isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", _dt.date.fromisoformat(self.as_of))

    def with_as_of(self, as_of: _dt.date | str) -> "Config":
        return replace(self, as_of=as_of)


DEFAULT = Config()
