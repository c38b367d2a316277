"""Determine voter eligibility from a wiki's edit log and profile the eligible cohort over time."""

from electorate.operators.eligibility import cohort
from electorate.policy import DEFAULT_POLICY, Days, Months, Policy
from electorate.sources.extract import EditLog

__all__ = ["DEFAULT_POLICY", "Days", "EditLog", "Months", "Policy", "cohort"]
