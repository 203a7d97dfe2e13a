"""Strict parsing of numbers held as text.

A cast alone is not validation: Spark's casts accept or reject different
spellings depending on ANSI mode, and they trim a wider set of blanks than
the inputs promise.  Each helper here first checks the exact spelling with
a regular expression and only then casts, so the result is the same under
any session setting, and a value that does not parse becomes null instead
of failing the job.  Callers route those nulls to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space that line-oriented inputs may carry around a value:
# space, tab, carriage return and line feed.
ASCII_SPACE = " \t\r\n"

# Patterns end in \z, not $: on the JVM $ also matches before a final CR
# or LF, which would let '12\n' pass as an integer.

# Optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with an optional fraction ('5.',
# '.5' too) and an optional exponent.  No NaN, Infinity, hex or digit
# separators.
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = "^" + DECIMAL + r"\z"

_INTEGER_TYPES = {"int": "int", "bigint": "bigint", "long": "bigint"}


def trim_chars(col: Column, chars: str = ASCII_SPACE) -> Column:
    """Remove any of ``chars`` from both ends of ``col``."""
    return F.trim(col, F.lit(chars))


def strip_one_cr(col: Column) -> Column:
    """Drop a single trailing carriage return, as left by CRLF line ends."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def integer_text(col: Column, type_name: str = "bigint", chars: str = ASCII_SPACE) -> Column:
    """``col`` as a signed integer of ``type_name`` ('int' or 'bigint').

    The value, trimmed of ``chars``, must be an optional sign and ASCII
    digits that fit the type; anything else gives null.
    """
    spark_type = _INTEGER_TYPES[type_name]
    trimmed = trim_chars(col, chars)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(spark_type))


def decimal_double(trimmed: Column) -> Column:
    """An already trimmed decimal number as a double; null when it is not
    spelled as a plain decimal number (no NaN, Infinity or hex)."""
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def is_finite(value: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def finite_double(col: Column, chars: str = ASCII_SPACE) -> Column:
    """``col`` as a finite double, or null when it is not a plain decimal
    number or overflows to infinity.

    This nests the trimmed value several times; when the result feeds
    further arithmetic, stage ``trim_chars``, ``decimal_double`` and
    ``is_finite`` as separate projections instead.
    """
    value = decimal_double(trim_chars(col, chars))
    return F.when(is_finite(value), value)
