"""Strict casts from payload text.

The models treat a malformed number or date as a broken build, not as a
missing value: a strict cast raises an error naming the offending text. The
same patterns let audits list offending values before a build runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are kept as exact decimals.
PRICE_TYPE = "decimal(38,9)"

# An integer: optional sign and digits. A number: the same with an optional
# fraction part. No spaces, exponents or words.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c) -> Column:
    """True when the text is an integer within bigint range."""
    c = _col(c)
    return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def is_number_text(c) -> Column:
    """True when the text is a plain decimal number that fits the price type."""
    c = _col(c)
    return c.rlike(NUMBER_TEXT) & c.try_cast(PRICE_TYPE).isNotNull()


def _date(c: Column) -> Column:
    """The date that yyyy-MM-dd text names, or NULL."""
    return F.when((F.length(c) == 10) & c.rlike(DATE_TEXT), c.try_cast("date"))


def is_date_text(c) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd."""
    return _date(_col(c)).isNotNull()


def _strict(c: Column, value: Column, what: str) -> Column:
    """``value``, which is read just once; fails the job when it is NULL but the text is not."""
    message = F.concat(F.lit(f"{what}: cannot read '"), c, F.lit("'"))
    return F.coalesce(value, F.when(c.isNotNull(), F.raise_error(message)))


def strict_bigint(c, what: str = "integer") -> Column:
    """Integer text as bigint; NULL stays NULL; anything else fails the job."""
    c = _col(c)
    return _strict(c, F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint")), what).cast("bigint")


def strict_decimal(c, what: str = "number") -> Column:
    """Number text as decimal(38,9); NULL stays NULL; anything else fails the job."""
    c = _col(c)
    return _strict(c, F.when(c.rlike(NUMBER_TEXT), c.try_cast(PRICE_TYPE)), what).cast(PRICE_TYPE)


def strict_date(c, what: str = "date") -> Column:
    """yyyy-MM-dd text as a date; NULL stays NULL; anything else fails the job."""
    c = _col(c)
    return _strict(c, _date(c), what).cast("date")
