"""Replay historical scheduled runs from a single source export."""

from collections.abc import Iterator
from datetime import date, timedelta

from zonelake.sources.source import ParquetSource

# Default run date for the preconfigured queries, which never read the system time.
RUN_DATE = date(2024, 3, 7)

DAILY = timedelta(days=1)
WEEKLY = timedelta(weeks=1)


def replay_runs(
    source: ParquetSource,
    last_run_date: date,
    n_runs: int,
    interval: timedelta = WEEKLY,
) -> Iterator[tuple[date, ParquetSource]]:
    """Yield each run date and the source as of that date. The last run gets the full export."""
    for remaining_runs in range(n_runs - 1, 0, -1):
        run_date = last_run_date - remaining_runs * interval
        yield run_date, source.as_of(run_date)
    yield last_run_date, source
