"""Calendar helpers for benefit weeks.

Benefit weeks run Sunday to Saturday and are named by their Saturday.  All
helpers return Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: ColumnOrName, fmt: str) -> Column:
    """Text to date with a fixed pattern; text that does not parse gives null."""
    return F.try_to_date(_col(c), fmt)


def parse_compact_date(c: ColumnOrName) -> Column:
    """`yyyyMMdd` text, as in week-ending and benefit-year-end fields."""
    return parse_date(c, "yyyyMMdd")


def parse_batch_date(c: ColumnOrName) -> Column:
    """`MMddyy` text of a certification batch; two-digit years fall in 2000-2099."""
    return parse_date(c, "MMddyy")


def parse_iso_date(c: ColumnOrName) -> Column:
    return parse_date(c, "yyyy-MM-dd")


def next_saturday(c: ColumnOrName) -> Column:
    """First Saturday strictly after the date; a Saturday moves a full week."""
    return F.next_day(_col(c), "Sat")


def week_ending(c: ColumnOrName) -> Column:
    """Saturday that ends the Sunday-to-Saturday week containing the date."""
    return F.next_day(F.date_sub(_col(c), 1), "Sat")


def weeks_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole weeks from start to end, truncated toward zero (not floored)."""
    return (F.datediff(_col(end), _col(start)) / F.lit(7)).cast("int")


def week_number(end: ColumnOrName, start: ColumnOrName) -> Column:
    """1-based week index since entry: weeks between plus one; may be 0 or negative."""
    return weeks_between(end, start) + F.lit(1)


def age_years(at: ColumnOrName, born: ColumnOrName) -> Column:
    """Age as days over 365.25, truncated toward zero; null when either date is null."""
    return (F.datediff(_col(at), _col(born)) / F.lit(365.25)).cast("int")


def year_start(end: ColumnOrName) -> Column:
    """Start of a benefit year that ends on `end`: one calendar year back plus one day."""
    return F.date_add(F.add_months(_col(end), -12), 1)


def epi_week(c: ColumnOrName) -> Column:
    """Epidemiological (Sunday-start) week number; 2019-12-29..2020-01-04 is week 1.

    The week belongs to the year of its Wednesday, so the Wednesday's day of
    year decides the number.
    """
    d = _col(c)
    wednesday = F.date_add(d, F.lit(4) - F.dayofweek(d))
    return ((F.dayofyear(wednesday) - 1) / F.lit(7)).cast("int") + 1


def load_stamp(as_of: str | None = None) -> Column:
    """Date of the load: today, or a fixed date for repeatable runs."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def shift_date(c: ColumnOrName, years: int = 0, days: int = 0) -> Column:
    """Calendar arithmetic: whole years (end of month clamps, 29 Feb -> 28 Feb), then days."""
    return F.date_add(F.add_months(_col(c), 12 * years), days)


def date_from_parts(y: ColumnOrName, m: ColumnOrName, d: ColumnOrName) -> Column:
    """Date from year, month and day integers."""
    return F.make_date(_col(y), _col(m), _col(d))


def quarter_number(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Consecutive number of a calendar quarter, so that differences count quarters."""
    return (_col(year) * 4 + _col(quarter) - 1).cast("int")


def quarter_of(c: ColumnOrName) -> Column:
    """Consecutive number of the calendar quarter that contains a date."""
    return quarter_number(F.year(_col(c)), F.quarter(_col(c)))
