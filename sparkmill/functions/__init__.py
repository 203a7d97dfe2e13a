"""Column expressions shared by the jobs.  All run inside the JVM."""

from sparkmill.functions.hashing import key_hash_fraction
from sparkmill.functions.parse import (
    ASCII_SPACE,
    decimal_double,
    finite_double,
    is_finite,
    integer_text,
    strip_one_cr,
    trim_chars,
)
from sparkmill.functions.text import TOKEN_BREAK, tokens

__all__ = [
    "ASCII_SPACE",
    "TOKEN_BREAK",
    "decimal_double",
    "finite_double",
    "is_finite",
    "integer_text",
    "key_hash_fraction",
    "strip_one_cr",
    "tokens",
    "trim_chars",
]
