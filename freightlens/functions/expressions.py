"""Column expressions used by the cleaning, loading and reporting operators.

Every function here returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a CSV reader treats as missing values (the default NA set of the
# pandas CSV reader, which the trip feed's producers rely on).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    + "".join(chr(code) for code in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Flag spellings accepted for is_cutoff, compared after trimming and lower-casing.
TRUE_FLAGS = ("true", "t", "yes", "y", "1")
FALSE_FLAGS = ("false", "f", "no", "n", "0")

# ISO wall-clock date-time: date, space or T, time, up to six fraction digits.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """NULL when the text equals one of the NA tokens, else the text unchanged."""
    c = col_of(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_whitespace(c: Column | str) -> Column:
    """Removes Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = col_of(c)
    return c.isNull() | (strip_whitespace(c) == F.lit(""))


def title_case(c: Column | str) -> Column:
    """Upper-cases a letter at the start or after a non-letter, lower-cases every other letter.

    ``initcap`` only starts words after spaces, so the text is cut after every
    non-letter and each piece is capitalised on its own.
    """
    pieces = F.split(col_of(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def clean_label(c: Column | str, missing: str = "Nan") -> Column:
    """Text label as stored: missing becomes ``missing``, else stripped and title-cased."""
    return F.coalesce(title_case(strip_whitespace(c)), F.lit(missing))


def parse_wallclock(c: Column | str) -> Column:
    """Parses a trimmed ISO date-time into TIMESTAMP_NTZ; anything else (or an impossible date) is NULL."""
    s = strip_whitespace(c)
    return F.when(s.rlike(WALLCLOCK_PATTERN), s.try_cast("timestamp_ntz"))


def parse_decimal(c: Column | str) -> Column:
    """Parses a plain decimal (sign and exponent allowed, outer white space ignored) into DOUBLE, else NULL."""
    s = strip_whitespace(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_flag(c: Column | str) -> Column:
    """Parses a yes/no spelling into BOOLEAN; unknown spellings and NULL give NULL."""
    s = F.lower(strip_whitespace(c))
    return F.when(s.isin(*TRUE_FLAGS), F.lit(True)).when(s.isin(*FALSE_FLAGS), F.lit(False))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Scales by 10**digits, rounds half to even, scales back; adding 0.0 turns -0.0 into 0.0."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(col_of(numerator), col_of(denominator))


def count_true(c: Column | str) -> Column:
    """Number of rows where the boolean is true; NULL counts as false."""
    return F.count_if(F.coalesce(col_of(c), F.lit(False)))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: the sum of a number column, the same whatever order its rows come in; NULL without values.

    Values are added as decimals with 15 places. Only where one is too large for that are they
    added as doubles.
    """
    c = col_of(c)
    decimal = c.try_cast("decimal(38,15)")
    exact = F.when(F.count(decimal) == F.count(c), F.try_sum(decimal).cast("double"))
    return F.coalesce(exact, F.sum(c))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes, with fractions, from one wall-clock time to another; NULL when either is."""
    span = (col_of(end) - col_of(start)).cast("interval second")
    return span.cast("decimal(20,6)").cast("double") / F.lit(60)


def hour_number(c: Column | str) -> Column:
    """Whole hours from the start of 1970 to a wall-clock time."""
    return F.floor(minutes_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c) / F.lit(60))


def hour_from_number(c: Column | str) -> Column:
    """The wall-clock hour that :func:`hour_number` turned into a number."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=col_of(c).cast("int"))
