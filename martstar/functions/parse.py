"""Typing rules for exported text: dates and numbers.

Exports carry every field as text. The cleaning rules are strict for dates and
lenient, but counted, for numbers:

* a sale date is ``month-day-yy`` (one or two digits for month and day, exactly
  two for the year) after trimming spaces, and must be a real calendar date;
  years 00-69 are 2000-2069 and 70-99 are 1970-1999; anything else is NULL;
* a quantity is the optionally signed integer leading the text after leading
  spaces, a money amount the leading decimal number rounded half away from zero
  to cents; text with no leading number becomes 0; NULL and values out of the
  column's range are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month-day-two-digit-year, the export's order date layout
SALE_DATE_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})$"
# first two-digit year read as the 1900s; lower ones are the 2000s
CENTURY_PIVOT = 70

# optionally signed whole number after leading spaces
INTEGER_PREFIX = r"^ *([+-]?[0-9]+)"
# optionally signed decimal number after leading spaces: 12, 12.5, .5
DECIMAL_PREFIX = r"^ *([+-]?[0-9]*\.?[0-9]+)"

QUANTITY_TYPE = "int"
MONEY_TYPE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(c: Column | str) -> Column:
    """The sale date of an export date text, or NULL when it does not follow the rule.

    The layout is checked with one pattern, then the text is parsed strictly
    (impossible dates give NULL). Two-digit years parse into 2000-2099, so
    years from the pivot on move back a century.
    """
    text = F.trim(_col(c))
    parsed = F.try_to_date(text, "M-d-yy")
    dated = F.when(F.year(parsed) >= 2000 + CENTURY_PIVOT, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(text.rlike(SALE_DATE_PATTERN), dated)


def repair_date(c: Column | str) -> Column:
    """The date of a text in another layout than the export's own, or NULL.

    Read are year-month-day, month/day/year and month-day-year with four-digit years, and month/day/year with a
    two-digit year by the rule of ``parse_sale_date``. Surrounding spaces don't matter.
    """
    text = F.trim(_col(c))
    layouts = {r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z": "yyyy-M-d", r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z": "M/d/yyyy",
               r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z": "M-d-yyyy"}
    found = [F.when(text.rlike(pattern), F.try_to_date(text, layout)) for pattern, layout in layouts.items()]
    short = F.when(text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"), parse_sale_date(F.translate(text, "/", "-")))
    return F.coalesce(*found, short)


def _leading_number(c: Column, pattern: str, target: str, on_bad: str) -> Column:
    lead = F.regexp_extract(c, pattern, 1)
    clean = c.rlike(pattern + r"\z")
    value = lead.try_cast(target)
    if on_bad == "coerce":
        parsed = F.when(lead == F.lit(""), F.lit(0).cast(target)).otherwise(value)
    elif on_bad == "null":
        parsed = F.when(clean, value)
    elif on_bad == "error":
        parsed = F.when(clean, value).otherwise(
            F.raise_error(F.concat(F.lit("not a clean number: "), c)).cast(target)
        )
    else:
        raise ValueError(f"on_bad must be coerce, null or error, not {on_bad!r}")
    return F.when(c.isNotNull(), parsed).cast(target)


def to_quantity(c: Column | str, on_bad: str = "coerce") -> Column:
    """Whole units from text by the leading-integer rule."""
    return _leading_number(_col(c), INTEGER_PREFIX, QUANTITY_TYPE, on_bad)


def to_money(c: Column | str, on_bad: str = "coerce") -> Column:
    """Rupees and paise from text by the leading-decimal rule, as decimal(12,2)."""
    return _leading_number(_col(c), DECIMAL_PREFIX, MONEY_TYPE, on_bad)


#: A whole amount with an optional rupee sign, its digits plain or grouped by commas in thousands or lakhs.
WRITTEN_AMOUNT = r"\A₹?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{2,3})*,[0-9]{3})(?:\.[0-9]+)?\z"


def plain_amount(c: Column | str) -> Column:
    """An amount text without rupee sign and grouping commas, if it is a whole amount written with them; else the text."""
    c = _col(c)
    return F.when(c.rlike(WRITTEN_AMOUNT), F.translate(c, "₹,", "")).otherwise(c)


def number_text_kind(c: Column | str, integer: bool) -> Column:
    """How a number text relates to the cleaning rule.

    'clean' when it is just the number, 'empty' for exactly '', 'partial' when a
    leading number is followed by other characters, 'none' when it has no
    leading number at all; NULL for NULL.
    """
    c = _col(c)
    pattern = INTEGER_PREFIX if integer else DECIMAL_PREFIX
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == F.lit(""), F.lit("empty"))
        .when(c.rlike(pattern + r"\z"), F.lit("clean"))
        .when(c.rlike(pattern), F.lit("partial"))
        .otherwise(F.lit("none"))
    )
