"""Calendar month and year expressions for payment dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_OF_YEAR = range(1, 13)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index that is continuous across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def in_year(date_col: str, year: int) -> Column:
    """Check whether a date is in `year`, using a range to allow Parquet predicate pushdown."""
    return F.col(date_col).between(date(year, 1, 1), date(year, 12, 31))


def in_payroll_month(month: date) -> Column:
    """Check whether a payment was made in the calendar month of `month`."""
    return F.col("payroll_month").between(
        month.replace(day=1), F.last_day(F.lit(month))
    )


def months_late() -> Column:
    """Return the number of months from reference month to payroll month; negative if paid early."""
    return month_index("payroll_month") - month_index("reference_month")


def is_retroactive(year: int) -> Column:
    """Check whether a payment was made in `year` for a reference month in the previous year."""
    return in_year("payroll_month", year) & in_year("reference_month", year - 1)
