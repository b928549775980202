"""Column helpers.

Each helper returns a ``Column`` built only from Spark's own functions, so
it stays inside whole-stage code generation. The helpers hold the few
places where a look-alike built-in would give a silently different answer:
integer means truncate (``avg`` would not), month spans count calendar
boundaries (``months_between`` would not), capitalization touches only the
first character (``initcap`` would not) and numeric text needs a guard
(a bare ``try_cast`` accepts ``1d`` and ``NaN``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Exact quotient of two whole numbers, truncated toward zero; NULL when ``b`` is 0.

    Plain decimal division rounds to a few places first, which can push a
    quotient such as 5,999,999 / 3,000,000 up to the next whole number.
    """
    a, b = a.cast("decimal(38,0)"), F.nullif(b.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    return ((a - a % b) / b).cast("decimal(38,0)")


def int_mean(c: Column | str) -> Column:
    """Aggregate: mean of an integer column truncated toward zero.

    The sum is divided exactly in decimal arithmetic and then truncated, so
    ``-7, 0`` gives ``-3`` and sums beyond 2**53 stay exact. NULLs are
    skipped; an all-NULL group gives NULL.
    """
    c = _col(c)
    return int_div(F.sum(c), F.count(c)).cast("long")


def int_mean_of(total: Column, count: Column) -> Column:
    """Truncated integer mean from an already computed sum and count."""
    return F.when(count > 0, int_div(total, count).cast("long"))


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half up (away from zero) to ``scale`` places, exactly.

    The division is done on integers scaled by ``10**scale``, so no
    intermediate rounding can move a value across a half. NULL when the
    count is zero or the total is NULL. Returns ``decimal(38, scale)``.
    """
    units = (total * (10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    magnitude = int_div(F.abs(units) * 2 + n, n * 2)
    rounded = F.when(units < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (rounded.cast("decimal(38,0)") / (10 ** scale))
                  .cast(f"decimal(38,{scale})"))


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Number of calendar-month boundaries between two dates.

    2023-01-31 to 2024-01-01 is 12, where ``months_between`` gives 11.03.
    """
    start, end = _col(start), _col(end)
    return (F.lit(12) * (F.year(end) - F.year(start))
            + F.month(end) - F.month(start)).cast("int")


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character and lower-case all the rest.

    ``mARY ANN`` becomes ``Mary ann``. NULL stays NULL.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


# Ordered (shape, format) rules for date text. The first rule whose regular
# expression matches the whole trimmed text decides the format; text that
# matches no rule, or that the format rejects, becomes NULL. Years must have
# four digits; months and days may lack their leading zero.
# Customer extract: a slash means year/month/day, dd-dd-dddd is day first.
CUSTOMER_DATE_RULES = (
    (r"(?s)\A.*/.*\z", r"\A\d{4}/\d{1,2}/\d{1,2}\z", "yyyy/M/d"),
    (r"\A\d{2}-\d{2}-\d{4}\z", r"\A\d{2}-\d{2}-\d{4}\z", "d-M-yyyy"),
    (r"(?s)\A.*\z", r"\A\d{4}-\d{1,2}-\d{1,2}\z", "yyyy-M-d"),
)
# Transaction feed: dd-dd-dddd is month first, then a dash means
# year-month-day and a slash year/month/day.
TRANSACTION_DATE_RULES = (
    (r"\A\d{2}-\d{2}-\d{4}\z", r"\A\d{2}-\d{2}-\d{4}\z", "M-d-yyyy"),
    (r"(?s)\A.*-.*\z", r"\A\d{4}-\d{1,2}-\d{1,2}\z", "yyyy-M-d"),
    (r"(?s)\A.*/.*\z", r"\A\d{4}/\d{1,2}/\d{1,2}\z", "yyyy/M/d"),
)


def parse_date_rules(c: Column | str, rules=CUSTOMER_DATE_RULES) -> Column:
    """Parse date text by the first matching rule of ``rules``.

    A rule is ``(selects, accepts, format)``: ``selects`` is the regular
    expression that picks the rule, ``accepts`` the full shape the text
    must then have, and ``format`` the Spark datetime pattern. Outer
    spaces are trimmed first. Impossible dates, extra text, two-digit years
    and junk give NULL; nothing raises, whatever the ANSI setting.
    """
    text = F.trim(_col(c))
    out = None
    for selects, accepts, fmt in rules:
        date = F.try_to_date(text, fmt)
        # Year 0000 has four digits but is no calendar year (1 BC); it is junk.
        parsed = F.when(text.rlike(accepts) & (F.year(date) >= 1), date)
        out = F.when(text.rlike(selects), parsed) if out is None else out.when(
            text.rlike(selects), parsed)
    return out


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to two places, as display text.

    Trailing zeros and a trailing point are dropped and ``%`` appended:
    ``79.21%``, ``1.6%``, ``4%``. The rounding is done in exact integer
    arithmetic. A NULL part, or a zero or NULL whole, gives just ``%``.
    """
    part, whole = _col(part).cast("decimal(38,0)"), _col(whole).cast("decimal(38,0)")
    scaled = part * 10000
    magnitude = int_div(F.abs(scaled) * 2 + F.abs(whole), F.abs(whole) * 2)
    hundredths = F.when(whole != 0, F.when((scaled < 0) != (whole < 0), -magnitude)
                        .otherwise(magnitude))
    text = (hundredths.cast("decimal(38,0)") / 100).cast("decimal(38,2)").cast("string")
    return F.concat(F.coalesce(F.regexp_replace(text, r"\.?0+$", ""), F.lit("")),
                    F.lit("%"))


# A number as pandas would read it: optional sign, digits with an optional
# point or a point and digits, optional exponent, optional outer white space.
NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def number_or_zero(c: Column | str, fill: float = 0.0) -> Column:
    """Numeric text to double; anything else (NULL, ``-``, ``NaN``, ``1,234``,
    ``1d``, ``inf``) becomes ``fill``."""
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(NUMBER_PATTERN),
               F.regexp_replace(c, r"\A\s+|\s+\z", "").try_cast("double")),
        F.lit(float(fill)))


# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus
# the information separators U+001C to U+001F.
_OUTER_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, CR)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")
