"""Householding and giving-lifecycle analytics for fundraising data, on Spark.

Raw CRM and gift-processing extracts go in; five warehouse tables (person
summary, household assignments, household profile, lifecycle status and the
gift fact) and the reports built on them come out, each as a lazy DataFrame.
"""

from almoner.config import DEFAULT, Config

__all__ = ["DEFAULT", "Config"]
