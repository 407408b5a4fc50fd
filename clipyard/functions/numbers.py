"""Number parsing and number-to-text rules of the preparation tool."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent notation accepted for numeric job options.
OPTION_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def trim_ws(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_option_number(text: Column) -> Column:
    """Parse a numeric option typed as text.

    Returns ``struct<given boolean, valid boolean, value double>``. NULL text
    is "not given" (valid, value NULL); blank text means 0; otherwise the
    trimmed text must be decimal or exponent notation for a finite value that
    is not negative. Hex, ``Infinity``, ``NaN`` and words are invalid.
    """
    t = trim_ws(text)
    numeric = t.rlike(OPTION_NUMBER_PATTERN)
    parsed = F.when(numeric, t.cast("double"))
    parsed = F.when(parsed == 0, F.lit(0.0)).otherwise(parsed)
    finite = parsed.isNotNull() & (parsed >= 0) & (parsed < float("inf"))
    valid = text.isNull() | (t == "") | (numeric & finite)
    value = F.when(text.isNull(), F.lit(None).cast("double")).when(t == "", F.lit(0.0)).when(valid, parsed)
    return F.struct(text.isNotNull().alias("given"), valid.alias("valid"), value.alias("value"))


def round_half_up(x: Column) -> Column:
    """Whole-number rounding with ties upward: floor(x + 0.5)."""
    return F.floor(x + F.lit(0.5))


def clamp(v: Column, lo: Column, hi: Column) -> Column:
    """max(lo, min(hi, v)); NULL when any input is NULL (unlike ``greatest``)."""
    capped = F.when(v > hi, hi).otherwise(v)
    raised = F.when(capped < lo, lo).otherwise(capped)
    return F.when(v.isNull() | lo.isNull() | hi.isNull(), F.lit(None)).otherwise(raised)


def fixed2(x: Column) -> Column:
    """``x`` written with exactly two decimals, rounding the exact binary value.

    Ties (values whose binary value lies exactly halfway, i.e. ``x * 8`` is an
    odd integer) round upward in magnitude; every other value is rounded by
    ``format_number``, which works on the exact binary expansion.
    """
    eighths = x * 8
    exact_tie = (eighths == F.floor(eighths)) & (F.pmod(F.abs(eighths), F.lit(2.0)) == 1)
    return (F.when(x.isNull() | F.isnan(x), F.lit(None))
            .when(exact_tie, F.format_string("%.2f", x))
            .otherwise(F.call_function("format_number", x, F.lit("0.00"))))


def js_number_text(x: Column) -> Column:
    """Shortest round-trip text of a double, as a JavaScript template prints it.

    Whole numbers have no ``.0`` (5.0 gives ``5``), fractions keep their
    shortest digits (3.75 gives ``3.75``) and very large or small magnitudes
    use ``e`` notation.
    """
    java = x.cast("string")
    # Java writes these magnitudes with an exponent; the types hold all of their shortest digits.
    written = (F.when(F.abs(x) < 1e-3, java.try_cast("decimal(38,24)").cast("string"))
               .when(F.abs(x) >= 1e7, java.try_cast("decimal(38,10)").cast("string")).otherwise(java))
    plain = F.regexp_replace(F.regexp_replace(written, r"0+$", ""), r"\.$", "")
    exp = F.regexp_replace(F.regexp_replace(F.regexp_replace(java, r"\.0E", "E"), "E", "e"), r"e(\d)", "e+$1")
    return (F.when(x.isNull(), F.lit(None))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .when(x == 0, F.lit("0"))
            .when((F.abs(x) < 1e-6) | (F.abs(x) >= 1e21), exp)
            .otherwise(plain))


def plain_number_text(x: Column) -> Column:
    """Shortest round-trip digits of a finite double without an exponent: 5.0 gives ``5``, 1.5e-7 ``0.00000015``."""
    java = F.abs(x).cast("string")
    part = lambda i: F.regexp_extract(java, r"^(\d+)\.(\d+)(?:E(-?\d+))?$", i)
    fraction = F.when(part(2) == "0", F.lit("")).otherwise(part(2))
    digits, power = F.concat(part(1), fraction), F.coalesce(part(3).try_cast("int"), F.lit(0))
    # The decimal point stands behind this many digits.
    point = F.length(part(1)) + power
    whole = F.when(point <= 0, F.lit("0")).otherwise(F.rpad(digits, point, "0"))
    rest = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(F.substring(digits, point + 1, F.length(digits)))
    text = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(F.lit("")))
    return F.when(x == 0, F.lit("0")).otherwise(text)
