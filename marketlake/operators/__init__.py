"""Generic DataFrame operators, parameterised by key, time and value columns."""

from marketlake.operators.latest import latest_per_key
from marketlake.operators.sequence import time_bucket, month_bucket, with_neighbors, changed
from marketlake.operators.history import number_runs, collapse_runs, close_intervals, scd2
from marketlake.operators.asof import effective_starts, point_in_time_join, as_of, latest_as_of

__all__ = [
    "latest_per_key",
    "time_bucket",
    "month_bucket",
    "with_neighbors",
    "changed",
    "number_runs",
    "collapse_runs",
    "close_intervals",
    "scd2",
    "effective_starts",
    "point_in_time_join",
    "as_of",
    "latest_as_of",
]
