"""Code lists and recoding rules for claimant attributes.

The label sets are the published ones for the claims file: integer codes map
to labels, and anything else (nulls included) falls to the default label.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender, race, ethnicity and disability codes to labels; unlisted codes are Unknown.
GENDER_LABELS = {1: "Male", 2: "Female"}
RACE_LABELS = {1: "White", 2: "African_American", 3: "Other_race", 4: "Other_race", 6: "Other_race"}
ETHNICITY_LABELS = {1: "Hispanic", 2: "Not_Hispanic"}
DISABILITY_LABELS = {1: "Disabled", 2: "Not_Disabled"}
UNKNOWN_LABEL = "Unknown"

# Education code ranges (inclusive; None = open upper end) to labels; the rest is Other.
EDUCATION_RANGES = [
    (1, 13, "Less_than_HS"),
    (14, 18, "HS_graduate_or_some_college"),
    (19, 20, "Associate"),
    (21, 22, "Bachelor"),
    (23, None, "Master_or_higher"),
]
EDUCATION_DEFAULT = "Other"

# Two-digit industry prefixes that stand for an unknown industry.
UNKNOWN_INDUSTRY_CODES = ["0", "00", "99"]

# Age bands (inclusive ends) used for weekly counts; ages outside 14-99 are left out.
AGE_BANDS = [(14, 24), (25, 34), (35, 44), (45, 54), (55, 64), (65, 99)]

DEMOGRAPHIC_COLUMNS = ["gender", "race", "ethnicity", "disability", "education"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, values: dict | None = None, ranges: Sequence | None = None,
           default: str | None = None) -> Column:
    """Map codes and inclusive code ranges to labels; the first matching rule wins.

    Nulls and unmatched codes take `default`.
    """
    col = _col(c)
    expr = None
    rules: list[tuple[Column, str]] = []
    for code, label in (values or {}).items():
        rules.append((col == F.lit(code), label))
    for lo, hi, label in ranges or []:
        cond = col >= F.lit(lo)
        if hi is not None:
            cond = cond & (col <= F.lit(hi))
        rules.append((cond, label))
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def demographic_label(column: str, c: Column | str | None = None) -> Column:
    """Label of one demographic code column, by its name."""
    src = _col(c if c is not None else column)
    if column == "gender":
        return recode(src, GENDER_LABELS, default=UNKNOWN_LABEL)
    if column == "race":
        return recode(src, RACE_LABELS, default=UNKNOWN_LABEL)
    if column == "ethnicity":
        return recode(src, ETHNICITY_LABELS, default=UNKNOWN_LABEL)
    if column == "disability":
        return recode(src, DISABILITY_LABELS, default=UNKNOWN_LABEL)
    if column == "education":
        return recode(src, ranges=EDUCATION_RANGES, default=EDUCATION_DEFAULT)
    raise ValueError(f"no label set for {column!r}")


def age_band(age: Column | str, bands: Iterable[tuple[int, int]] = AGE_BANDS) -> Column:
    """Band label such as '25-34'; null outside every band."""
    a = _col(age)
    expr = None
    for lo, hi in bands:
        cond = (a >= lo) & (a <= hi)
        label = F.lit(f"{lo}-{hi}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to `width`, then keep the first `width` characters."""
    col = _col(c)
    padded = F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)
    return F.substring(padded, 1, width)


def cut_text(c: Column | str, width: int) -> Column:
    """First `width` characters, untrimmed and case kept."""
    return F.substring(_col(c), 1, width)


def yes_flag(c: Column | str) -> Column:
    """1 for exactly 'Y', 0 for any other text, null for null."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(None).cast("int")).when(col == "Y", 1).otherwise(0)


def to_int(c: Column | str) -> Column:
    """Text to int; invalid text gives null."""
    return _col(c).try_cast("int")


def not_in(c: Column | str, values: Sequence) -> Column:
    """Membership negated so that nulls are kept (SQL NOT IN would drop them)."""
    return ~F.coalesce(_col(c).isin(list(values)), F.lit(False))


def is_integer_text(c: Column | str) -> Column:
    """True when text, tested as delivered, is an optionally signed 32-bit integer."""
    col = _col(c)
    return F.coalesce(col.rlike(r"^[+-]?[0-9]+$") & col.try_cast("int").isNotNull(), F.lit(False))
