"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen; none of them needs a Python worker.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stock date that reads as year-month-day: four-digit year, one- or
# two-digit month and day.
YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# A lead time that reads as a decimal number: optional sign, digits,
# optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# A reservation suffix at the very end of a customer order number: _RES or
# _RES followed by one digit. \z, not $, so a final newline is not skipped.
RES_SUFFIX = r"_RES[0-9]?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters trimmed from both ends of keys: space, tab, no-break space.
BLANKS = " \t\u00a0"


def trim_blanks(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and no-break spaces
    (a character-set trim, much cheaper per row than a regex)."""
    return F.btrim(col_of(c), F.lit(BLANKS))


def norm_key(c: str | Column) -> Column:
    """Join key: upper-cased and trimmed of spaces, tabs and no-break spaces."""
    return F.upper(trim_blanks(c))


def parse_ymd(c: str | Column) -> Column:
    """Date from year-month-day text, NULL when the text does not read as one."""
    c = col_of(c)
    return F.when(c.rlike(YMD_TEXT), F.try_to_date(c, "yyyy-M-d"))


def unreadable_date(c: str | Column) -> Column:
    """True for date text that is present but does not read as year-month-day."""
    c = col_of(c)
    return c.isNotNull() & parse_ymd(c).isNull()


def parse_decimal(c: str | Column) -> Column:
    """Number from trimmed decimal text, NULL when unreadable (`2wk`, `TBD`)."""
    t = trim_blanks(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month")


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL (never raises, never infinite)."""
    return F.when(b != 0, a / b)


def strict_greatest(*cols: Column) -> Column:
    """GREATEST that is NULL when any argument is NULL (Spark's skips NULLs)."""
    any_null = cols[0].isNull()
    for c in cols[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.greatest(*cols))


def strict_least(*cols: Column) -> Column:
    """LEAST that is NULL when any argument is NULL."""
    any_null = cols[0].isNull()
    for c in cols[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.least(*cols))


def ceil6(c: Column) -> Column:
    """Smallest whole number >= c, after rounding c to 6 decimals.

    The rounding keeps float noise (6/30*7*5 = 7.000000000000001) from
    adding a whole unit.
    """
    return F.ceil(F.round(c, 6)).cast("double")


def round6(c: Column) -> Column:
    """Round half away from zero to a whole number, after rounding to 6 decimals."""
    return F.round(F.round(c, 6), 0).cast("double")


def effective_qty(outbound: str = "outbound_qty", prepare: str = "prepare_qty",
                  notice: str = "delivery_notice_qty", ordered: str = "order_qty") -> Column:
    """Quantity at the furthest reported stage: the first non-NULL, non-zero of
    outbound, prepared and delivery-notice quantity, else the ordered quantity."""
    return F.coalesce(F.nullif(F.col(outbound), F.lit(0.0)),
                      F.nullif(F.col(prepare), F.lit(0.0)),
                      F.nullif(F.col(notice), F.lit(0.0)),
                      F.col(ordered))


def base_customer_order_no(c: str | Column = "customer_order_no") -> Column:
    """Customer order number without one final reservation suffix."""
    return F.regexp_replace(col_of(c), RES_SUFFIX, "")


def next_month(month_first: date) -> date:
    return date(month_first.year + month_first.month // 12, month_first.month % 12 + 1, 1)


def in_month(date_col: Column, month_first: date) -> Column:
    """date_col within the calendar month starting at `month_first`, written
    as a half-open range of literals so parquet statistics can prune."""
    return (date_col >= F.lit(month_first)) & (date_col < F.lit(next_month(month_first)))
