"""Brute-force reference implementation of the eligibility rule, per account and instant."""

import calendar
from collections import defaultdict
from datetime import datetime, timedelta

from electorate.policy import Days, Months, Policy
from tests.support.wiki import Wiki


def cutoff(as_of: datetime, span: Days | Months) -> datetime:
    if isinstance(span, Days):
        return as_of - timedelta(days=span.count)
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - span.count, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    if as_of.day > last_day:
        return datetime(year, month + 1, last_day, 23, 59, 59)
    return as_of.replace(year=year, month=month + 1)


class EligibilityOracle:
    """Computes point-in-time voter eligibility, ignoring edits made after the as-of time."""

    def __init__(self, wiki: Wiki, policy: Policy) -> None:
        self.policy = policy
        tables = wiki.tables
        user_by_actor = dict(tables["actors"])
        namespace_by_page = dict(tables["wiki_pages"])
        excluded_users = {
            user
            for user, group in tables["memberships"]
            if group in policy.excluded_groups
        }
        candidates = {
            user
            for user, _, edit_count, _ in tables["accounts"]
            if user not in excluded_users
            and edit_count is not None
            and edit_count >= policy.min_total_edits
        }
        self.edits = defaultdict(list)
        for _, page, actor, timestamp in tables["revisions"]:
            if user_by_actor.get(actor) in candidates:
                edited_at = datetime.strptime(timestamp, "%Y%m%d%H%M%S")
                self.edits[user_by_actor[actor]].append(
                    (edited_at, namespace_by_page.get(page) in policy.namespaces)
                )

    def voters(self, as_of: datetime) -> dict[int, tuple[int, int]]:
        """Return the total and recent article edit counts for each eligible account."""
        policy, eligible = self.policy, {}
        recent_cutoff = cutoff(as_of, policy.recent_window)
        for user, edits in self.edits.items():
            article_edits = [
                edited_at
                for edited_at, is_article in edits
                if is_article and edited_at <= as_of
            ]
            recent_count = sum(edited_at > recent_cutoff for edited_at in article_edits)
            if (
                len(article_edits) >= policy.min_total_edits
                and recent_count >= policy.min_recent_edits
                and min(edits)[0] <= cutoff(as_of, policy.tenure)
            ):
                eligible[user] = len(article_edits), recent_count
        return eligible
