"""Column expressions that type and validate raw reading columns.

Raw files carry every code as zero-padded text and dates as text.  These
helpers stay inside Catalyst (no Python UDF), so they compile into the
whole-stage code of the scan that feeds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_date(c: str | Column) -> Column:
    """The text parsed as a calendar date when written YYYY-MM-DD, else null.

    Month 13, day 30 of February and slash-separated dates all give null.
    Once the pattern holds, a date cast parses exactly the strict
    ``yyyy-MM-dd`` form, at a fraction of the cost of a formatter.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def is_valid_date(c: str | Column) -> Column:
    return parsed_date(c).isNotNull()


def is_all_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits that fit an integer (null text is false)."""
    c = _col(c)
    return F.coalesce(c.rlike(DIGITS_PATTERN), F.lit(False)) & c.try_cast("int").isNotNull()


def code_value(c: str | Column) -> Column:
    """Integer value of an all-digit code ("06" is 6), null otherwise."""
    c = _col(c)
    return F.when(is_all_digits(c), c.try_cast("int"))


def clean_double(c: str | Column) -> Column:
    """The value as a double with NaN turned into null."""
    c = _col(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def date_range_text(first_year: int, last_year: int) -> Column:
    """A filter on the raw date text that keeps every valid date of the years.

    For valid YYYY-MM-DD text, string order is date order, so this range is
    exact for the rows that survive validation, and Parquet can evaluate it
    at the scan (it shows up under PushedFilters).
    """
    return (F.col("date_local") >= F.lit(f"{first_year:04d}-01-01")) & (
        F.col("date_local") <= F.lit(f"{last_year:04d}-12-31")
    )


def with_year_month(df, date_col: str = "date_local"):
    """Add ``year`` and ``month`` taken from a ``YYYY-MM-DD`` text or date column.

    Text that is not a real date gives null year and month.
    """
    d = F.col(date_col)
    parsed = d if dict(df.dtypes).get(date_col) == "date" else parsed_date(d)
    return df.withColumns({"year": F.year(parsed), "month": F.month(parsed)})
