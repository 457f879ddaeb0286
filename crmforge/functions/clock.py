"""Run clock helpers: window bounds and the run stamp.

A run reads the clock once; that reading stamps every row the run writes and
is the base of the two request bounds: the won-deal cutoff (366 days back)
and the incremental bound (one hour before the last successful run). Both
bounds are cut down to a whole second and written as UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WON_WINDOW = "INTERVAL 366 DAYS"
OVERLAP = "INTERVAL 1 HOURS"
BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def whole_second(ts: Column) -> Column:
    """Drop the fraction of a second (never rounds up)."""
    return F.date_trunc("second", ts)


def won_cutoff(run_at: Column) -> Column:
    return whole_second(run_at - F.expr(WON_WINDOW))


def changed_since(last_ok: Column) -> Column:
    return whole_second(last_ok - F.expr(OVERLAP))


def bound_text(ts: Column) -> Column:
    """A bound as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC (the session zone)."""
    return F.date_format(ts, BOUND_FORMAT)
