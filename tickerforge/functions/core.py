"""Column-expression helpers shared by the operators.

Everything here is built from Spark built-ins, so the expressions stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with its columns ``names`` computed where they are defined, once a row.

    Spark moves filters towards the data and writes out a computed column there
    for each of its mentions, so a long expression that builds on others grows
    many times over. Filters do not pass a generated column.
    """
    rest = [c for c in df.columns if c not in names]
    return df.select(*rest, F.inline(F.array(F.struct(*names)))).select(*df.columns)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL: in Spark NaN compares above every number."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL divisor; negatives kept."""
    return F.try_divide(col(num), col(den))


def parse_iso_date(c: str | Column) -> Column:
    """Text as a strict ``YYYY-MM-DD`` date; anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_date_prefix(c: str | Column) -> Column:
    """The first ten characters of a vendor timestamp as a date, else NULL."""
    return parse_iso_date(F.substring(col(c), 1, 10))


# Every character Python's ``str.strip()`` treats as white space: ASCII
# controls 9-13 and 28-31, space, NEL, no-break space and the Unicode spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A decimal number with commas anywhere in it.
NUMBER = (rf"^[{WHITESPACE}]*(,*[+-]?,*(?:\d[\d,]*(?:\.[\d,]*)?|\.,*\d[\d,]*)(?:[eE],*[+-]?,*\d[\d,]*)?)"
          rf"[{WHITESPACE}]*$")


def strip_ws(c: str | Column) -> Column:
    """Trim surrounding white space of any kind (tabs, no-break spaces).

    Trimming by a set compares both ends with all of its characters, which
    takes several times as long as this expression.
    """
    return F.regexp_extract(col(c), rf"(?s)^[{WHITESPACE}]*(.*[^{WHITESPACE}])?", 1)


def is_blank(c: str | Column) -> Column:
    """NULL, empty or white space only."""
    c = col(c)
    return c.isNull() | (strip_ws(c) == "")


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on magnitude)."""
    return F.round(col(c), places)


def lenient_number(c: str | Column) -> Column:
    """Parse text with thousands commas as a double; unparseable is NULL.

    A regex admits only plain decimal notation, because Spark would
    otherwise accept forms such as ``1d`` or ``nan``. It finds the number
    between white space itself, which is much faster than trimming first, and
    ``c`` is evaluated once. Other text never reaches the cast, where each
    failure would cost an exception.
    """
    number = F.get(F.regexp_extract_all(col(c), F.lit(NUMBER), F.lit(1)), F.lit(0))
    return F.replace(number, F.lit(","), F.lit("")).try_cast("double")


def week_ending_friday(d: str | Column) -> Column:
    """Friday closing the Saturday-to-Friday week that holds ``d``."""
    return F.next_day(F.date_sub(col(d), 1), "FRI")
