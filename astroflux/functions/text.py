"""Strict parsing of numbers held as text.

Spark's own casts are lenient: they accept '1.0d', 'inf' and an int with
surrounding control characters.  The measurement feeds define a narrower
grammar, so every conversion goes through a regular-expression guard first
and then ``try_cast``, which also turns out-of-range integers into NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign, then digits.  No spaces, nor a line break at the end.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# A number: decimal or exponent form with optional sign, NaN, or a signed Infinity.
NUMBER_PATTERN = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"

# White space removed around numbers: space, tab, LF, CR, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, FF, VT)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_int(c, strip: bool = True) -> Column:
    """Text to int; NULL unless the (optionally stripped) text is an int in range."""
    s = strip_spaces(c) if strip else _col(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_double(c, strip: bool = True) -> Column:
    """Text to double; NULL unless the (optionally stripped) text is a number."""
    s = strip_spaces(c) if strip else _col(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def typed_sql(column: str, kind: str) -> str:
    """SQL for the named text column read as ``kind``, by the rules of :func:`parse_int` and :func:`parse_double`."""
    name = f"`{column}`"
    if kind == "string":
        return name
    pattern = {"int": INT_PATTERN, "double": NUMBER_PATTERN}[kind]
    text = f"trim(BOTH ' \\t\\n\\r\\u000c\\u000b' FROM {name})"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {kind}) END"


def is_finite(c) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    x = _col(c)
    return F.coalesce(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))
