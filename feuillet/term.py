"""The school's term calendar: default date ranges of the jobs.

Every job takes its dates as parameters; these are the defaults for the
current term.
"""

from __future__ import annotations

import datetime as dt

# First and last class day of the term.
TERM_FIRST = "2026-01-05"
TERM_LAST = "2026-06-26"
# The calendar used for idle-run reports runs to the end of the last week.
CALENDAR_LAST = "2026-06-28"
# Runs whose sheets are already back in bronze ("past" runs).
PAST_LAST = "2026-06-21"
# Runs of the week being collected from the folders.
COLLECT_FIRST = "2026-06-22"
COLLECT_LAST = "2026-06-26"
# The next run to generate.
NEXT_RUN_DATE = "2026-06-22"
NEXT_RUN_SESSION = "matin"
# Default sheet folder, relative to the workspace.
GENERATED_BASE = "data/generated"
# Instant stamped on rows by a load when no clock is given.
DEFAULT_LOAD_CLOCK = "2026-06-29 06:00:00"


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
