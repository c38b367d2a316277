"""Default timestamps for the queries. No query reads the system clock."""

from datetime import UTC, datetime

RUN_INSTANT = datetime(2024, 3, 1, 5, 42, tzinfo=UTC)

# Range of daily runs covered by the change feeds.
FIRST_FEED_RUN = datetime(2024, 3, 2, 5, 42, tzinfo=UTC)
LAST_FEED_RUN = datetime(2024, 4, 1, 5, 42, tzinfo=UTC)

# Runs on a leap day and the day after, where calendar and fixed-length intervals differ most.
LEAP_RUNS = (datetime(2024, 2, 29, 5, 42, tzinfo=UTC), RUN_INSTANT)

# Start times of past votes.
VOTE_OPENINGS = (
    datetime(2020, 6, 15, 12, 0, tzinfo=UTC),
    datetime(2021, 11, 20, 18, 30, tzinfo=UTC),
    datetime(2023, 9, 10, 0, 0, tzinfo=UTC),
    RUN_INSTANT,
)
