"""The warehouse model as one set of lazily built, shared DataFrame plans.

A :class:`Warehouse` wires the operators to the loaded sources.  Each
property is a lazy plan built once per instance, so the queries that share a
step (the primary credits, the household lines, the anchor, the fact) share
one plan for it, and a refresh can materialise a step once for every table
that reads it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.operators import assignments as A
from almoner.operators import fact as M
from almoner.operators import gifts as G
from almoner.operators import households as H
from almoner.operators import lifecycle as L
from almoner.operators import persons as P
from almoner.operators import reports as R
from almoner.operators.common import likely_in, merged
from almoner.sources.loader import Sources


class Warehouse:
    """Shared plans over one set of sources and one configuration.

    ``persons`` may be given as an already written person summary table; the
    other builds then read their households from it, as a nightly refresh does.
    """

    def __init__(
        self,
        src: Sources,
        cfg: Config = DEFAULT,
        persons: DataFrame | None = None,
        staged: dict[str, DataFrame] | None = None,
    ):
        self.src = src
        self.cfg = cfg
        self._persons = persons
        self._staged = staged or {}
        # Materialised steps (for example a written ``credited`` table) replace
        # the plan of the property of the same name.
        for name, df in self._staged.items():
            self.__dict__[name] = df

    # --- people --------------------------------------------------------------

    @cached_property
    def persons(self) -> DataFrame:
        if self._persons is not None:
            return self._persons
        s = self.src
        return P.person_summary(
            s.crm_personal_data, s.crm_relationships, s.crm_involvements, s.zip_territories, self.cfg
        )

    @cached_property
    def person_households(self) -> DataFrame:
        """Per person: ``emplid``, ``household_id`` and ``dt_of_death``."""
        if self._persons is not None:
            return self._persons.select("emplid", "household_id", "dt_of_death")
        people = self.src.crm_personal_data.select("emplid", "dt_of_death")
        return P.form_households(P.link_spouses(people, self.src.crm_relationships, self.cfg)).select(
            "emplid", "household_id", "dt_of_death"
        )

    @cached_property
    def households(self) -> DataFrame:
        """Person to household map (``emplid``, ``household_id``)."""
        return self.person_households.select("emplid", "household_id")

    @cached_property
    def member_attributes(self) -> DataFrame:
        """Per person: household, resolved postal and source code."""
        cols = ["emplid", "household_id", "postal", "source_code"]
        if self._persons is not None:
            return self._persons.select(*cols)
        people = P.resolve_address(self.src.crm_personal_data)
        people = P.link_spouses(people, self.src.crm_relationships, self.cfg)
        return P.form_households(people).select(*cols)

    @cached_property
    def roster(self) -> DataFrame:
        return P.household_roster(self.person_households)

    # --- gifts ---------------------------------------------------------------

    @cached_property
    def primary(self) -> DataFrame:
        return G.primary_recognition(self.src.gift_recognition)

    @cached_property
    def credits(self) -> DataFrame:
        return G.attribute_credits(self.primary, self.households)

    @cached_property
    def _eligible(self) -> DataFrame:
        return G.eligible_gifts(self.src.where("gift_details", G.eligibility(self.cfg)), self.cfg)

    def _with_credit(self, gifts: DataFrame) -> DataFrame:
        """Gifts with the person and organisation of their primary credit, not yet with a household."""
        return gifts.join(merged(self.primary.select(*G.GIFT_KEY, "emplid", "ext_org_id", "sa_id_type")), G.GIFT_KEY)

    @cached_property
    def credited(self) -> DataFrame:
        """Eligible gifts with their primary credit, donor and household."""
        attributed = self.credits.select(*G.GIFT_KEY, "donor_id", "household_id", "sa_id_type")
        return self._eligible.join(merged(attributed), G.GIFT_KEY, "inner")

    @cached_property
    def lines(self) -> DataFrame:
        """All-time eligible lines by household (lenient splits)."""
        lines = G.household_gift_lines(self.credited, self.src.gift_designations, self.src.account_master, self.cfg)
        return lines.withColumnRenamed("des_pct_amt", "designation_amt")

    @cached_property
    def _profile_lines(self) -> DataFrame:
        """The rows of ``lines`` for totals per household: dealt out by household, not by gift."""
        if "credited" in self._staged:
            return self.lines
        s = self.src
        lines = G.household_gift_lines(self._with_credit(self._eligible), s.gift_designations, s.account_master, self.cfg)
        return G.attribute_credits(lines, self.households).withColumnRenamed("des_pct_amt", "designation_amt")

    @cached_property
    def anchor(self) -> DataFrame:
        return G.fiscal_anchor(self.src.gift_details, self.src.gift_sessions, self.cfg)

    @cached_property
    def window(self) -> DataFrame:
        return G.reporting_window(self.anchor, self.cfg)

    @cached_property
    def firsts(self) -> DataFrame:
        if "credited" in self._staged:
            return G.first_gifts(self.lines)
        s = self.src
        lines = G.household_gift_lines(self._with_credit(self._eligible), s.gift_designations, s.account_master, self.cfg)
        return G.first_gifts_of_credits(lines, self.households)

    @cached_property
    def fact_rows(self) -> DataFrame:
        s = self.src
        sessions = s.where("gift_sessions", G.posted(self.cfg))
        if "credited" in self._staged:
            gifts = M.windowed_posted_gifts(self.credited, sessions, self.window, self.cfg)
        else:
            # Only gifts that the fact keeps look up their household.
            recent = M.windowed_posted_gifts(self._eligible, sessions, self.window, self.cfg)
            gifts = G.attribute_credits(self._with_credit(recent), self.households)
        # Splits and channel rows of batches without a gift in the window are left out before they are dealt out.
        start = self.window.select("window_start").scalar()
        batches = self._eligible.where(F.col("gift_dt") >= start).select("session_no")
        splits, tx = (likely_in(df, "session_no", batches) for df in (s.gift_designations, s.tx_data))
        return M.fact_lines(gifts, splits, s.account_master, tx, self.firsts, self.cfg)

    @cached_property
    def fact(self) -> DataFrame:
        return M.gift_household_lifecycle(self.fact_rows)

    # --- lifecycle -------------------------------------------------------------

    @cached_property
    def history_gifts(self) -> DataFrame:
        """Strictly eligible gifts up to the as-of date with their household."""
        splits, accounts = self.src.gift_designations, self.src.account_master
        if "credited" in self._staged:
            return L.strictly_eligible(self.credited, splits, accounts, self.cfg)
        # The household comes last, so that credits go to their persons once and not back to their gifts.
        gifts = L.strictly_eligible(self._with_credit(self._eligible), splits, accounts, self.cfg)
        return G.attribute_credits(gifts, self.households)

    @cached_property
    def history(self) -> DataFrame:
        return L.giving_history(self.history_gifts, self.cfg)

    @cached_property
    def deceased_source(self) -> DataFrame:
        return self.person_households.select("household_id", "dt_of_death")

    @cached_property
    def lifecycle(self) -> DataFrame:
        return L.lifecycle_status(self.history, self.anchor, self.deceased_source, self.cfg)

    # --- households and assignments ----------------------------------------------

    @cached_property
    def info(self) -> DataFrame:
        s = self.src
        return H.household_info(self._profile_lines, self.member_attributes, s.crm_involvements, s.org_addresses, self.cfg)

    @cached_property
    def active_assignments(self) -> DataFrame:
        return A.active_assignments(self.src.crm_staff_assignments, self.households, self.cfg)

    @cached_property
    def assignments(self) -> DataFrame:
        return A.household_assignments(self.active_assignments)

    # --- report bases ----------------------------------------------------------------

    @cached_property
    def fy_totals(self) -> DataFrame:
        return R.household_fy_totals(self.fact, self.cfg)

    @cached_property
    def growth(self) -> DataFrame:
        return R.multi_year_growth(self.fact, self.cfg)
