"""Ingestion stamps.

Pulls are stamped at landing time in the compact UTC form
``yyyyMMdd'T'HHmmss'Z'`` (for example ``20240102T210000Z``). Older loads and
manual uploads carry ISO-8601 text instead, which is read as a fallback.
Anything else, including impossible dates or hours, reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The landing stamp format, UTC.
COMPACT_STAMP = "yyyyMMdd'T'HHmmss'Z'"

_COMPACT_TEXT = r"^[0-9]{8}T[0-9]{6}Z$"
# The same pattern with the trailing Z read as a zone, so that parsing does not
# depend on the session time zone.
_COMPACT_PARSE = "yyyyMMdd'T'HHmmssX"
# ISO-8601 date or date-time: T or space, optional seconds and fraction,
# optional Z or numeric offset (none meaning UTC).
_ISO_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_time(c) -> Column:
    """The stamp read strictly in the compact form, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_COMPACT_TEXT), F.try_to_timestamp(c, F.lit(_COMPACT_PARSE)))


def _iso_time(c: Column) -> Column:
    return F.when(c.rlike(_ISO_TEXT), c.try_cast("timestamp"))


def pull_time(c) -> Column:
    """The pull time of a stamp: compact form first, then ISO-8601, else NULL."""
    c = _col(c)
    return F.coalesce(compact_time(c), _iso_time(c))


def stamp_form(c) -> Column:
    """How a stamp reads: ``compact``, ``fallback`` or ``unreadable``."""
    c = _col(c)
    return (
        F.when(compact_time(c).isNotNull(), F.lit("compact"))
        .when(_iso_time(c).isNotNull(), F.lit("fallback"))
        .otherwise(F.lit("unreadable"))
    )


def format_compact(ts) -> Column:
    """A timestamp as a compact UTC stamp, fractions of a second dropped.

    Relies on the session time zone being UTC (see ``marketlake.session.prepare``).
    """
    return F.date_format(_col(ts), COMPACT_STAMP)
